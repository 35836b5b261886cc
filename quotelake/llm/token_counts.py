"""Incremental token counting that avoids re-encoding whole documents after edits.

`count_tokens` encodes a corpus once and builds a small segment tree (see `token_tree`) to store with
each document. `edit_and_recount` then re-encodes only the region around each edit. Neither
triggers a shuffle.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, size, when, zeroifnull

from quotelake.llm.encoding import Encoder
from quotelake.llm.frames import read_documents, text_or_empty, with_computed_columns
from quotelake.llm.secrets import plan_redactions
from quotelake.llm.token_tree import Edit, TokenTree, apply_edits
from quotelake.operators.lookup import unique_column_name

LEAF_LENGTH = 96


def count_tokens(
    docs: DataFrame, tokenizer_path: str | None = None, leaf_length: int = LEAF_LENGTH
) -> DataFrame:
    """Add or replace the `n_tokens` and `token_tree` columns using a byte-level BPE tokenizer.

    Each row is tokenized in full and independently, regardless of its ID. Empty or null text has zero tokens.
    """
    encoder = _load_byte_level_encoder(docs.sparkSession, tokenizer_path)

    def count_document_tokens(text: str) -> tuple[int, bytes]:
        tree = TokenTree.of(text, encoder, leaf_length)
        return tree.tokens, tree.to_bytes()

    return with_computed_columns(
        docs,
        count_document_tokens,
        "n_tokens bigint, token_tree binary",
        text_or_empty(),
    )


def edit_and_recount(
    counted_docs: DataFrame,
    tokenizer_path: str | None = None,
    leaf_length: int = LEAF_LENGTH,
) -> DataFrame:
    """Apply `edits` to the output of `count_tokens`, updating `text`, `n_tokens` and `token_tree`.

    `edits` is an array of (`start`, `end`, `replacement`) structs, with code point offsets into the original text.
    The output drops it and adds `n_reencoded`, the number of re-encoded characters. Documents without
    edits are unchanged, and their text never leaves the JVM.

    Edits are ordered by start, then end, then array position. Offsets are clamped to the text bounds and to
    the end of the previous edit. An edit with a null offset is ignored, and a null replacement deletes the
    range. The tree is rebuilt if it is null or its length doesn't match the text.
    """
    encoder = _load_byte_level_encoder(counted_docs.sparkSession, tokenizer_path)

    def edit_document(
        text: str | None, tree_bytes: bytes | None, raw_edits: list[dict] | None
    ) -> tuple:
        if not raw_edits:
            return (None,)
        edits = _resolve_overlapping_edits(raw_edits, len(text))
        tree = tree_bytes and TokenTree.from_bytes(tree_bytes)
        num_reencoded = 0
        if not tree or tree.characters != len(text):
            tree = TokenTree.of(text, encoder, leaf_length)
            num_reencoded = len(text)
        num_reencoded += tree.apply(text, edits, encoder, leaf_length)
        return (
            (
                apply_edits(text, edits, 0, len(text)),
                tree.tokens,
                tree.to_bytes(),
                num_reencoded,
            ),
        )

    result_col = unique_column_name(counted_docs, "edited")
    has_edits = size("edits") > 0
    schema = f"{result_col} struct<text: string, n_tokens: bigint, token_tree: binary, n_reencoded: bigint>"
    inputs = (
        when(has_edits, text_or_empty()),
        when(has_edits, col("token_tree")),
        col("edits"),
    )
    updates = {
        name: coalesce(col(result_col)[name], name)
        for name in ("text", "n_tokens", "token_tree")
    }
    updates["n_reencoded"] = zeroifnull(col(result_col)["n_reencoded"])
    return (
        with_computed_columns(counted_docs, edit_document, schema, *inputs)
        .withColumns(updates)
        .drop("edits", result_col)
    )


def edit_aware_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens before and after secret redaction."""
    counted_docs = count_tokens(
        plan_redactions(read_documents(spark, data_dir).select("doc_id", "text"))
    )
    before_edits = counted_docs.withColumns(
        {"n_before": col("n_tokens"), "n_edits": size("edits").cast("bigint")}
    )
    return edit_and_recount(before_edits).selectExpr(
        "doc_id",
        "n_before as n_tokens",
        "n_edits",
        "n_tokens as n_tokens_edited",
        "n_reencoded",
    )


def _load_byte_level_encoder(
    spark: SparkSession, tokenizer_path: str | None
) -> Encoder:
    encoder = Encoder(spark, tokenizer_path)
    if not encoder.is_byte_level:
        raise ValueError(
            "counts can be updated in parts only for a plain byte-level BPE"
        )
    return encoder


def _resolve_overlapping_edits(raw_edits: list[dict], text_length: int) -> list[Edit]:
    valid_edits = [
        edit
        for edit in raw_edits
        if edit and edit["start"] is not None and edit["end"] is not None
    ]
    edits, end = [], 0
    for edit in sorted(valid_edits, key=lambda edit: (edit["start"], edit["end"])):
        start = min(max(edit["start"], end), text_length)
        end = min(max(edit["end"], start), text_length)
        edits.append((start, end, edit["replacement"] or ""))
    return edits
