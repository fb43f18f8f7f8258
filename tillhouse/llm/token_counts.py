"""Incremental token counting: update counts after edits without re-encoding the whole document.

A byte-level BPE tokenizer first splits text into pre-tokens, and tokens never span pre-tokens.
Regardless of wider context, a pre-token ends at the end of a run of letters or digits and at the
start of whitespace, so the counts on either side of these stable boundaries are independent. Each
document has a segment tree that stores character and token counts per subtree, and whose leaves
are short runs of pre-tokens between stable boundaries. An edit re-encodes only the leaves that
cover the edited range plus one character on each side.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from functools import lru_cache
from operator import add
from pathlib import Path

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, collect_list, sort_array, struct

from tillhouse.llm.backtracking import BoundedCache
from tillhouse.llm.corpus import Corpus, chunked_udf
from tillhouse.operators.joins import join_lookup

# Pre-tokenization pattern for GPT-2-style byte-level vocabularies.
PRE_TOKEN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
WORDS_PER_LEAF = 32

# Matches the pre-tokens between two stable boundaries: whitespace, symbols, then letters or digits.
# The first alternative is only a fast path for the common case.
_WORD = regex.compile(r"(?s) \p{L}++|(?=.)\s*+[^\s\p{L}\p{N}]*+(?:\p{L}++|\p{N}++)?")
_PRE_TOKEN = regex.compile(PRE_TOKEN)
_TREE_SCHEMA = "tree struct<chars: array<int>, tokens: array<int>>"
_EDITS_TYPE = "array<struct<seq: long, start: long, length: long, replacement: string>>"


def default_ranks() -> str:
    """Return the path of the 50,000-token BPE rank file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class TokenTree:
    """Segment tree of character and token counts.

    Stored in heap order: node 1 is the root, and the second half of each list holds the leaves.
    """

    def __init__(self, chars: list[int], tokens: list[int]) -> None:
        self.chars, self.tokens = chars, tokens

    @classmethod
    def from_leaves(cls, chars: list[int], tokens: list[int]) -> TokenTree:
        """Build a tree from per-leaf counts, padding with empty leaves to a power of two."""

        def build_nodes(level: list[int]) -> list[int]:
            width = 1 << max(len(level) - 1, 0).bit_length()
            nodes = level = level + [0] * (width - len(level))
            while len(level) > 1:
                level = list(map(add, level[::2], level[1::2]))
                nodes = level + nodes
            return [0, *nodes]

        return cls(build_nodes(chars), build_nodes(tokens))

    def locate(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing character ``position``."""
        node, start = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if position - start >= self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def edit(
        self, text: str, start: int, end: int, replacement: str, count_tokens: Callable
    ) -> tuple[str, int]:
        """Replace ``text[start:end]`` and return the new text and re-encoded character count."""
        first = last = len(self.chars) // 2
        region_start = region_end = 0
        if text:
            first, region_start = self.locate(max(start - 1, 0))
            last, region_end = self.locate(min(end, len(text) - 1))
            region_end += self.chars[last]
        region = text[region_start:start] + replacement + text[end:region_end]
        chars, tokens = _split_into_leaves(region, count_tokens, last - first + 1)
        if len(chars) > last - first + 1:
            leaves = len(self.chars) // 2
            chars = self.chars[leaves:first] + chars + self.chars[last + 1 :]
            tokens = self.tokens[leaves:first] + tokens + self.tokens[last + 1 :]
            rebuilt = self.from_leaves(
                *([n for n in sums if n] for sums in (chars, tokens))
            )
            self.chars, self.tokens = rebuilt.chars, rebuilt.tokens
        else:
            padding = [0] * (last - first + 1 - len(chars))
            for sums, leaves in ((self.chars, chars), (self.tokens, tokens)):
                sums[first : last + 1] = leaves + padding
                _update_ancestors(sums, first, last)
        return text[:region_start] + region + text[region_end:], len(region)


def build_token_trees(
    docs: DataFrame,
    ranks_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_tokens`` and ``tree`` columns. Persist both to update counts incrementally.

    Special tokens are treated as ordinary text. Null and empty texts have zero tokens, and long
    texts are not truncated. Rows are processed independently, regardless of id. ``ranks_file`` only
    needs to exist on the driver.
    """
    corpus = Corpus(docs, id_col, text_col)
    ranks = Path(ranks_file or default_ranks()).read_bytes()

    def build_trees(chunk: pa.RecordBatch) -> dict:
        count_tokens = _make_word_token_counter(ranks)
        texts = chunk["text"].to_pylist()
        trees = [
            TokenTree.from_leaves(*_split_into_leaves(text or "", count_tokens))
            for text in texts
        ]
        return {
            "n_tokens": [tree.tokens[1] for tree in trees],
            "tree": list(map(vars, trees)),
        }

    return corpus.annotated(
        corpus.rows, chunked_udf(build_trees, f"n_tokens long, {_TREE_SCHEMA}", "text")
    )


def attach_edits(
    docs: DataFrame, edits: DataFrame, id_col: str = "doc_id"
) -> DataFrame:
    """Left-join edit rows (doc_id, seq, start, length, replacement) as an ``edits`` array column.

    Edits with a null or unmatched id are dropped. Rows with the same id receive the same edits.
    """
    corpus = Corpus(docs, id_col)
    edit_list = collect_list(struct("seq", "start", "length", "replacement")).alias(
        "edits"
    )
    edits = edits.groupBy(col("doc_id").cast("long").alias("doc_id")).agg(edit_list)
    rows = corpus.hidden.withColumn("doc_id", corpus.column(id_col).cast("long"))
    return corpus.result(join_lookup(rows, edits, "doc_id", "left"), edits="edits")


def apply_edits(
    docs: DataFrame,
    ranks_file: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Apply the ``edits`` column to rows built by ``build_token_trees`` with the same rank file.

    Updates the text, ``tree`` and ``n_tokens``, and adds ``reencoded_chars``. Each edit replaces
    ``length`` characters with ``replacement`` at ``start``, a zero-based offset into the result of
    the previous edits. Edits are applied in (seq, start, length, replacement) order, nulls first,
    and are not deduplicated. Ranges are clamped to the text.

    A null length or replacement is treated as empty, and an edit with a null start is a no-op. A
    null text is treated as empty once edited. The tree is rebuilt if it is null or does not match
    the text length. Each edit re-encodes about one leaf regardless of text length, unless it
    touches a longer pre-token.
    """
    corpus = Corpus(docs, id_col, text_col)
    ranks = Path(ranks_file or default_ranks()).read_bytes()
    edits = sort_array(array_compact(corpus.column("edits").cast(_EDITS_TYPE)))
    rows = corpus.rows.withColumns({"tree": corpus.column("tree"), "edits": edits})

    def edit_chunk(chunk: pa.RecordBatch) -> dict:
        count_tokens = _make_word_token_counter(ranks)
        edited_rows = []
        for row in chunk.to_pylist():
            text, reencoded_chars = row["text"], 0
            if row["tree"] and row["tree"]["chars"][1] == len(text or ""):
                tree = TokenTree(**row["tree"])
            else:
                tree = TokenTree.from_leaves(
                    *_split_into_leaves(text or "", count_tokens)
                )
                reencoded_chars = tree.chars[1]
            for edit in row["edits"] or ():
                if edit["start"] is not None:
                    start = min(max(edit["start"], 0), tree.chars[1])
                    end = min(
                        max(edit["start"] + (edit["length"] or 0), start), tree.chars[1]
                    )
                    text, n_chars = tree.edit(
                        text or "", start, end, edit["replacement"] or "", count_tokens
                    )
                    reencoded_chars += n_chars
            edited_rows.append((text, tree.tokens[1], vars(tree), reencoded_chars))
        return dict(
            zip(
                ("text", "n_tokens", "tree", "reencoded_chars"),
                map(list, zip(*edited_rows)),
            )
        )

    schema = f"text string, n_tokens long, {_TREE_SCHEMA}, reencoded_chars long"
    rows = rows.withColumn(
        "found", chunked_udf(edit_chunk, schema, "text", "tree", "edits")
    )
    result_cols = {
        name: col("found")[name] for name in ("n_tokens", "tree", "reencoded_chars")
    }
    return corpus.result(rows, **{text_col: col("found")["text"]}, **result_cols)


def _split_into_leaves(
    text: str, count_tokens: Callable, available_leaves: int = 0
) -> tuple[list[int], list[int]]:
    """Split ``text`` into leaves and return their character and token counts.

    The leaf size is doubled if that makes the text fit in ``available_leaves``.
    """
    words = _WORD.findall(text, concurrent=False)
    leaf_size = WORDS_PER_LEAF
    if available_leaves * leaf_size < len(words) <= 2 * available_leaves * leaf_size:
        leaf_size *= 2
    leaves = [
        words[start : start + leaf_size] for start in range(0, len(words), leaf_size)
    ]
    return [len("".join(leaf)) for leaf in leaves], [
        sum(map(count_tokens, leaf)) for leaf in leaves
    ]


def _update_ancestors(sums: list[int], first: int, last: int) -> None:
    while first > 1:
        first, last = first // 2, last // 2
        for node in range(first, last + 1):
            sums[node] = sums[2 * node] + sums[2 * node + 1]


@lru_cache(maxsize=2)
def _make_word_token_counter(ranks_file: bytes) -> Callable[[str], int]:
    """Return a cached function that counts the tokens in a word.

    The pattern's lookahead makes tiktoken overflow on very long whitespace runs. That alternative
    only matters for words with multiple leading whitespace characters, so it is removed and those
    words are pre-tokenized here.
    """
    pairs = map(bytes.split, ranks_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    pattern = PRE_TOKEN.replace(r"\s+(?!\S)|", "")
    encoding = tiktoken.Encoding(
        "bpe", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )

    def count_tokens(word: str) -> int:
        if word[:2].isspace():
            return sum(
                len(encoding.encode_ordinary(piece))
                for piece in _PRE_TOKEN.findall(word)
            )
        return len(encoding.encode_ordinary(word))

    return BoundedCache(count_tokens).__getitem__
