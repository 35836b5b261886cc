"""Front-coded runs of sorted strings, merged with a loser tree that tracks longest common prefixes (LCP).

Based on Ng and Kakehi, "Merging String Sequences by Longest Common Prefixes" (2008), and Bingmann,
Sanders and Schimek, "Communication-Efficient String Sorting" (2020).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import zstandard

# (sort key, payload, integer fields). All entries must have the same number of integer fields.
Entry = tuple[bytes, bytes, Sequence[int]]
# An entry preceded by the LCP length of its key and the previous key.
CodedEntry = tuple[int, bytes, bytes, Sequence[int]]

_EXHAUSTED = (-1, b"", b"", ())
_ENTRY_HEADER_BYTES = 16
_ENTRIES_PER_BATCH = 4096
_ENTRIES_READ_AHEAD = 64


def common_prefix_lengths(strings: Sequence[bytes]) -> np.ndarray:
    """Return the LCP array: the number of leading bytes each string shares with the previous one."""
    lcps = np.zeros(len(strings), np.int64)
    for batch_start in range(0, len(strings) - 1, _ENTRIES_PER_BATCH):
        batch = strings[batch_start : batch_start + _ENTRIES_PER_BATCH + 1]
        lengths = np.fromiter(map(len, batch), np.int64, len(batch))
        padded = (
            np.array(batch, f"S{lengths.max() + 1}")
            .view(np.uint8)
            .reshape(len(batch), -1)
        )
        mismatches = padded[1:] != padded[:-1]
        mismatches[
            np.arange(len(mismatches)), np.minimum(lengths[1:], lengths[:-1])
        ] = True
        lcps[batch_start + 1 : batch_start + len(batch)] = mismatches.argmax(axis=1)
    return lcps


def encode_run(entries: Sequence[Entry]) -> bytes:
    """Serialize and compress sorted entries, omitting the prefix each key shares with the previous one."""
    keys, payloads, int_fields = zip(*entries)
    lcps = common_prefix_lengths(keys).tolist()
    suffixes = [key[lcp:] for key, lcp in zip(keys, lcps)]
    table = np.array(
        [lcps, list(map(len, suffixes)), list(map(len, payloads)), *zip(*int_fields)],
        "<i8",
    )
    # Group bytes by significance (byte shuffle) so the many zero bytes compress well.
    byte_planes = table.view(np.uint8).reshape(-1, 8).T
    body = (part for pair in zip(payloads, suffixes) for part in pair)
    return zstandard.compress(
        b"".join([np.array(table.shape, "<i8").tobytes(), byte_planes.tobytes(), *body])
    )


def decode_run(run: bytes) -> Iterator[CodedEntry]:
    """Yield the entries of a run serialized by `encode_run`, with their LCP lengths."""
    data = zstandard.decompress(run)
    num_fields, num_entries = np.frombuffer(data, "<i8", 2).tolist()
    byte_planes = np.frombuffer(
        data, np.uint8, 8 * num_fields * num_entries, _ENTRY_HEADER_BYTES
    ).reshape(8, -1)
    table = byte_planes.T.copy().view("<i8").reshape(num_fields, num_entries).T
    key = b""
    end = _ENTRY_HEADER_BYTES + byte_planes.size
    for batch_start in range(0, num_entries, _ENTRIES_READ_AHEAD):
        for lcp, suffix_length, payload_length, *int_fields in table[
            batch_start : batch_start + _ENTRIES_READ_AHEAD
        ].tolist():
            payload_start = end
            suffix_start = end + payload_length
            end = end + payload_length + suffix_length
            key = key[:lcp] + data[suffix_start:end]
            yield lcp, key, data[payload_start:suffix_start], int_fields


def merge_runs(runs: Sequence[Iterator[CodedEntry]]) -> Iterator[CodedEntry]:
    """Perform a k-way merge of one or more sorted runs.

    Each tree node stores the losing run and the LCP length of that run's head and the key that beat it.
    Along the path from the previous winner's leaf to the root, all LCPs are relative to that winner.
    The head with the longer LCP sorts first, so bytes are compared only when the LCPs are equal,
    and only beyond the common prefix.
    """
    num_runs = len(runs)
    heads = [_EXHAUSTED] * num_runs
    losers = [None] * num_runs
    loser_lcps = [0] * num_runs

    def advance(run: int) -> tuple[int, int] | None:
        """Sift a run's next entry up the tree. During initialization, stop at the first empty node."""
        heads[run] = next(runs[run], _EXHAUSTED)
        lcp, node = heads[run][0], (num_runs + run) >> 1
        while node:
            other_run = losers[node]
            other_lcp = loser_lcps[node]
            if other_run is None:
                losers[node], loser_lcps[node] = run, lcp
                return None
            if other_lcp > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    other_run,
                    other_lcp,
                )
            elif other_lcp == lcp >= 0:
                current_key = heads[run][1]
                other_key = heads[other_run][1]
                pair_lcp = lcp
                min_length = min(len(current_key), len(other_key))
                while (
                    pair_lcp < min_length
                    and current_key[pair_lcp] == other_key[pair_lcp]
                ):
                    pair_lcp += 1
                loser_lcps[node] = pair_lcp
                if (
                    other_key[pair_lcp : pair_lcp + 1]
                    < current_key[pair_lcp : pair_lcp + 1]
                ):
                    losers[node], run = run, other_run
            node >>= 1
        return run, lcp

    winner, lcp = [advance(run) for run in range(num_runs)][-1]
    while lcp >= 0:
        _, key, payload, int_fields = heads[winner]
        yield lcp, key, payload, int_fields
        winner, lcp = advance(winner)
