"""Token counts of whole texts without their token ids.

A byte-level tokenizer first cuts a text into pre-tokens and never joins two of them, so
a text's count is the sum over its pre-tokens. Each task counts the frequencies of the
pre-tokens of every text, has the tokenizer split each distinct pre-token once, and joins
the two by the pre-token.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.llm.words import blocks, text_or_empty, without

PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
"""How byte-level tokenizers cut a text into pre-tokens."""

KNOWN_PRE_TOKENS = 1_000_000
"""Distinct pre-tokens that a task remembers; it starts afresh beyond that."""

RESULT = ("n_bytes", "n_tokens", "over_limit")


def piece_counter(tokenizer_json: str):
    """Arrow function that replaces (text) by its number of tokens."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [re.escape(t["content"]) for t in json.loads(tokenizer_json)["added_tokens"]]
        special = re.compile("|".join(sorted(added, key=len, reverse=True)) or r"(?!)")
        cut = regex.compile(PRE_TOKEN).findall
        pieces: dict[str, int] = {}
        for block in blocks(batches):
            texts = [special.split(t) for t in block.column("text").to_pylist()]
            found = [Counter(cut(parts[0])) if len(parts) == 1 else Counter(w for p in parts for w in cut(p)) for parts in texts]
            if len(pieces) > KNOWN_PRE_TOKENS:
                pieces.clear()
            new = list(set().union(*found) - pieces.keys())
            pieces.update(zip(new, (len(e.ids) for e in tokenizer.encode_batch(new, add_special_tokens=False))))
            counts = [len(parts) - 1 + sum(pieces[w] * n for w, n in words.items()) for parts, words in zip(texts, found)]
            yield pa.RecordBatch.from_arrays([block.column("row"), pa.array(counts, pa.int64())], ["row", "n_tokens"])

    return count


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, text: str = "text") -> DataFrame:
    """Count the tokens of every text as the tokenizers library does for a byte-level file.

    No begin, end or other special tokens are added. Where a text contains the string of a
    special token, it counts as that one token. ``tokenizer_file`` is read by the driver,
    so that other machines need no copy.

    Returns the input columns with n_bytes (UTF-8), n_tokens and over_limit (more than
    ``limit`` tokens); input columns with one of these names are replaced. A null text
    counts as empty: 0 tokens. An empty table gives an empty one.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    kind = json.loads(tokenizer_json)
    if kind["normalizer"] or (kind["pre_tokenizer"] or {}).get("type") != "ByteLevel" or kind["pre_tokenizer"]["add_prefix_space"]:
        raise ValueError("this counts for byte-level tokenizers without a normaliser or added first space")
    docs = without(docs, RESULT)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), text_or_empty(text).alias("text"))
    counted = rows.mapInArrow(piece_counter(tokenizer_json), rows.select("row").schema.add("n_tokens", "long"))
    size = F.octet_length(F.coalesce(F.col(f"row.{text}").cast("string"), F.lit(""))).cast("long")
    return counted.select("row.*", size.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
