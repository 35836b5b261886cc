"""A segment tree over the pre-tokens of a text, used to update its token count incrementally after edits.

A byte-level BPE never merges across pre-tokens, so token counts are additive when a text is split at
pre-token boundaries. Each leaf covers a short run of whole pre-tokens, and each node stores the character
and token counts of its subtree.
"""

import zlib
from collections.abc import Sequence

import numpy as np

from quotelake.llm.encoding import Encoder, split_at_token_boundaries

# (start, end, replacement), with offsets in code points.
Edit = tuple[int, int, str]

_CHARACTERS, _TOKENS = 0, 1
_MAX_RUNS_PER_LEAF = 4


class TokenTree:
    """An array-backed segment tree: node 1 is the root, `n` has children `2n` and `2n + 1`, and leaves fill the second half."""

    def __init__(self, leaves: np.ndarray):
        self._build(leaves)

    @classmethod
    def of(cls, text: str, encoder: Encoder, leaf_length: int) -> "TokenTree":
        """Build a tree by encoding all of `text`."""
        return cls(_compute_run_sizes(text, encoder, leaf_length))

    @classmethod
    def from_bytes(cls, data: bytes) -> "TokenTree":
        """Deserialize a tree written by `to_bytes`."""
        return cls(np.frombuffer(zlib.decompress(data), "<u4").reshape(-1, 2))

    def to_bytes(self) -> bytes:
        """Serialize and compress the non-empty leaves, using a few bytes per leaf."""
        leaves = self._nodes[self._width :]
        return zlib.compress(
            leaves[leaves[:, _CHARACTERS] > 0].astype("<u4").tobytes(), 1
        )

    @property
    def characters(self) -> int:
        """The number of characters in the text."""
        return int(self._nodes[1, _CHARACTERS])

    @property
    def tokens(self) -> int:
        """The number of tokens in the text."""
        return int(self._nodes[1, _TOKENS])

    def apply(
        self, text: str, edits: Sequence[Edit], encoder: Encoder, leaf_length: int
    ) -> int:
        """Update the tree for sorted, disjoint `edits` to `text` and return the number of re-encoded characters."""
        num_reencoded, oversized_regions = 0, []
        for first_leaf, last_leaf, start, end, region_edits in self._regions(edits):
            edited_text = apply_edits(text, region_edits, start, end)
            num_reencoded += len(edited_text)
            run_sizes = _compute_run_sizes(edited_text, encoder, leaf_length)
            for leaf, leaf_run_sizes in enumerate(
                np.array_split(run_sizes, last_leaf - first_leaf + 1), first_leaf
            ):
                self._set(leaf, leaf_run_sizes.sum(axis=0))
            if len(run_sizes) > _MAX_RUNS_PER_LEAF * (last_leaf - first_leaf + 1):
                oversized_regions.append((first_leaf, last_leaf, run_sizes))
        if oversized_regions:
            self._make_room(oversized_regions)
        return num_reencoded

    def _build(self, leaves: np.ndarray) -> None:
        width = self._width = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = self._nodes = np.zeros((2 * width, 2), np.int64)
        nodes[width : width + len(leaves)] = leaves
        while width > 1:
            nodes[width // 2 : width] = (
                nodes[width : 2 * width : 2] + nodes[width + 1 : 2 * width : 2]
            )
            width //= 2

    def _locate(self, position: int) -> tuple[int, int, int]:
        """Return the leaf containing `position` (clamped to the text) and its start and end offsets."""
        lengths = self._nodes[:, _CHARACTERS]
        position = max(min(position, self.characters - 1), 0)
        node = 1
        start = 0
        while node < self._width:
            node *= 2
            if position >= start + lengths[node]:
                start, node = start + int(lengths[node]), node + 1
        return node, start, start + int(lengths[node])

    def _regions(self, edits: Sequence[Edit]) -> list[tuple]:
        """Return the leaf ranges affected by `edits` as (first leaf, last leaf, start, end, edits) tuples.

        A pre-token boundary depends on the character on each side of it. A region includes the characters just
        before and after its edits, so its outer boundaries remain valid after editing.
        """
        regions = []
        for edit in edits:
            (first_leaf, start, _), (last_leaf, _, end), region_edits = (
                self._locate(edit[0] - 1),
                self._locate(edit[1]),
                [],
            )
            if regions and first_leaf <= regions[-1][1]:
                first_leaf, _, start, _, region_edits = regions.pop()
            region_edits.append(edit)
            regions.append((first_leaf, last_leaf, start, end, region_edits))
        return regions

    def _set(self, leaf: int, counts: np.ndarray) -> None:
        self._nodes[leaf >> np.arange(leaf.bit_length())] += counts - self._nodes[leaf]

    def _make_room(self, oversized_regions: list[tuple]) -> None:
        """Rebuild the tree, splitting oversized regions into more leaves so later edits to them stay cheap."""
        parts, next_leaf = [], self._width
        for first_leaf, last_leaf, run_sizes in oversized_regions:
            parts += [self._nodes[next_leaf:first_leaf], run_sizes]
            next_leaf = last_leaf + 1
        self._build(np.concatenate([*parts, self._nodes[next_leaf:]]))


def apply_edits(text: str, edits: Sequence[Edit], start: int, end: int) -> str:
    """Return `text[start:end]` with `edits` applied. Edits must be sorted, disjoint and within that range."""
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _compute_run_sizes(text: str, encoder: Encoder, leaf_length: int) -> np.ndarray:
    runs = split_at_token_boundaries(text, leaf_length)
    return np.array(
        [list(map(len, runs)), list(map(len, map(encoder.encoder_for(text), runs)))],
        np.int64,
    ).T
