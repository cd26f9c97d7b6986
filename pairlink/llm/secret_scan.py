"""Secrets such as access tokens in documents, told from harmless strings by a random forest.

Candidates are long runs of letters and digits, and whatever follows a word such as password
or token, also if it is short or has other characters. Features describe the
string itself (length, how its characters follow each other, how much of it is made of
common word parts), whether it is part of a path or address, and the words before it. A
random forest trained from labelled findings then removes the false ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairlink.llm.words import blocks, text_or_empty, without

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.\-]{16,}")
BEFORE = 40
SECRET_WORDS = re.compile(r"(?i)(token|secret|passw(or)?d|pwd|api[_-]?key|access[_-]?key|private[_-]?key|auth|credential|bearer)")
DIGEST_WORDS = re.compile(r"(?i)(sha\d*|md5|commit|digest|checksum|hash|uuid|guid|revision|etag|integrity)")
VALUE = re.compile(SECRET_WORDS.pattern + r"""\w*["'`]?(?:\s*[=:]+\s*|\s+is\s+|\s+)(?:(?:bearer|basic)\s+)?["'`]?(?P<value>[^\s"'`]{6,})""")
"""A secret word and the value after it."""
ASSIGNED = re.compile(r"[=:]\s*[\"'`]?$")
WORD_PARTS = "the and ing ion ent ter est ver for tha ere con per pro com sta ment able data name user file path test main page list type time line text code view item".split()
FEATURES = [
    "length", "digits", "capitals", "marks", "changes", "entropy", "likely_pairs", "word_parts", "path", "hex", "secret_word", "digest_word", "assigned",
]
RESULT = ("candidate", "span_start", "span_end", *FEATURES)


def describe(candidate: str, before: str, after: str) -> list[float]:
    """The features of a candidate, given the text around it."""
    n = len(candidate)
    low = candidate.lower()
    kinds = [0 if c.isdigit() else 1 if c.islower() else 2 if c.isupper() else 3 for c in candidate]
    shares = np.unique([*candidate], return_counts=True)[1] / n
    vowels = [c in "aeiou" for c in low]
    return [
        float(n), kinds.count(0) / n, kinds.count(2) / n, kinds.count(3) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:])) / n, float(-(shares * np.log2(shares)).sum()),
        sum(a != b and x.isalpha() and y.isalpha() for a, b, x, y in zip(vowels, vowels[1:], low, low[1:])) / n,
        sum(len(p) * low.count(p) for p in WORD_PARTS) / n,
        float(before.endswith(("/", "\\", "@")) or after.startswith(("@", "/")) or candidate.count("/") > 1 or "://" in before[-12:]),
        float(all(c in "0123456789abcdef-" for c in low)),
        float(bool(SECRET_WORDS.search(before))), float(bool(DIGEST_WORDS.search(before))), float(bool(ASSIGNED.search(before))),
    ]


def candidate_spans(text: str) -> list[tuple[int, int]]:
    """Where the candidates are; a long run that meets a value after a secret word is left to that value."""
    values = []
    for m in VALUE.finditer(text):
        start, end = m.span("value")
        values.append((start, start + max(1, len(text[start:end].rstrip(".,;)")))))
    spans, k = [*values], 0
    for m in CANDIDATE.finditer(text):
        while k < len(values) and values[k][1] <= m.start():
            k += 1
        if k == len(values) or values[k][0] >= m.end():
            spans.append(m.span())
    return sorted(spans)


def find_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every candidate in every whole text, with its place in characters and its features.

    A candidate has 16 characters or more, or 6 after a secret word. Returns the document's columns
    but the text, once for each candidate; input columns with the name of a new one are
    replaced. Null and empty texts give no row, and an empty table gives an empty one.
    """
    docs = without(docs, RESULT)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text]
    rows = docs.select(F.struct(*rest, F.lit(0).alias("_")).alias("row"), text_or_empty(text).alias("text"))

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            places, found = [], []
            for d, t in enumerate(block.column("text").to_pylist()):
                for start, end in candidate_spans(t):
                    places.append(d)
                    found.append([t[start:end], start, end, *describe(t[start:end], t[max(0, start - BEFORE) : start], t[end : end + 3])])
            columns = [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * len(RESULT), [pa.string(), pa.int64(), pa.int64(), *[pa.float64()] * len(FEATURES)])]
            yield pa.RecordBatch.from_arrays([block.column("row").take(pa.array(places, pa.int64())), *columns], ["row", *RESULT])

    kinds = rows.select("row").schema.add("candidate", "string").add("span_start", "long").add("span_end", "long")
    for name in FEATURES:
        kinds = kinds.add(name, "double")
    return rows.mapInArrow(find, kinds).select("row.*", *RESULT).drop("_")


def learn_secrets(findings: DataFrame, text: str = "text", label: str = "secret", trees: int = 30, seed: int = 17) -> PipelineModel:
    """Train the forest from labelled findings: texts whose candidates are all secrets (1) or all not (0).

    Rows without a label or a candidate are left out; at least one candidate must remain.
    """
    rows = find_candidates(findings.where(F.col(label).isNotNull()).select(text, F.col(label).cast("double").alias("label")), text)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, featuresCol="features", labelCol="label")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows)


def scan_secrets(docs: DataFrame, model: PipelineModel, text: str = "text", threshold: float = 0.5) -> DataFrame:
    """The candidates in docs that the forest takes for secrets.

    Returns the document's columns but the text, with candidate, span_start, span_end and
    secret_score, once for each secret. Nulls and name clashes are handled as in
    ``find_candidates``.
    """
    docs = without(docs, ["secret_score", "features", "rawPrediction", "probability", "prediction"])
    scored = model.transform(find_candidates(docs, text)).withColumn("secret_score", vector_to_array("probability")[1])
    return scored.where(F.col("secret_score") >= threshold).drop(*FEATURES, "features", "rawPrediction", "probability", "prediction")
