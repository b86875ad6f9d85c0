"""Secrets in whole texts: fixed rules, and a character network for what the rules miss.

The rules find assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Every other long token with a digit in it is a candidate. The
rules' findings and a sample of other candidates train a character network
that reads each candidate with its surroundings; candidates above its calibrated
threshold are added to the rules' findings, which all stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightdeck.llm.char_network import CharNetwork, encode_window, train
from flightdeck.sources.tables import read_table

#: Labelled findings of each kind, secret or not, that the network is trained on at most.
LABELLED_FINDINGS = 1500
#: Share of known secrets that the network's threshold has to find.
RECALL = 0.99
#: Kinds of findings, in the order used where several start together.
KINDS = ("assign", "access", "hex", "likely")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_DIGIT = re.compile(r"[0-9]")
_LONG_TOKEN = re.compile(r"(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]{16,}")

Span = tuple[int, str, int]


def rule_spans(text: str) -> list[Span]:
    """The rules' findings as ``(start, kind, end)`` in code points; kinds may overlap."""
    spans: list[Span] = []
    if "=" in text or ":" in text:
        spans += [(m.start(), "assign", m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), "access", m.end()) for m in _ACCESS.finditer(text)]
    return spans + [(m.start(), "hex", m.end()) for m in _HEX.finditer(text)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Long tokens that hold a digit."""
    if not _DIGIT.search(text):
        return []
    return [m.span() for m in _LONG_TOKEN.finditer(text) if _DIGIT.search(m[0])]


def with_overlaps(places: list[tuple[int, int]], spans: list[Span]) -> list[tuple[int, int, bool]]:
    """Add to each place whether any span overlaps it; a text may hold very many of both."""
    starts, ends = sorted(span[0] for span in spans), sorted(span[2] for span in spans)
    return [(start, end, bisect_left(starts, end) > bisect_right(ends, start)) for start, end in places]


def find_secrets(texts: list[str], network: CharNetwork | None) -> list[list[Span]]:
    """The rules' findings and the network's, in order of start and kind, for each text."""
    found, windows, places = [], [], []
    for number, text in enumerate(texts):
        found.append(rule_spans(text))
        if network is not None:
            for start, end, known in with_overlaps(candidates(text), found[-1]):
                if not known:
                    windows.append(encode_window(text, start, end))
                    places.append((number, start, end))
    if windows:
        for (number, start, end), probability in zip(places, network.probabilities(np.stack(windows))):
            if probability >= network.threshold:
                found[number].append((start, "likely", end))
    return [sorted(spans, key=lambda span: (span[0], KINDS.index(span[1]))) for spans in found]


def train_network(documents: DataFrame, findings: int = LABELLED_FINDINGS) -> CharNetwork | None:
    """Train the network on at most ``findings`` secrets and as many other candidates.

    Both are drawn by a hash of their surroundings from the candidates of all
    texts. Without examples of both kinds there is no network.
    """

    @F.pandas_udf("array<binary>")
    def labelled_windows(texts: pd.Series) -> pd.Series:
        def windows(text):
            text = text or ""
            places = candidates(text)
            marked = with_overlaps(places, rule_spans(text) if places else [])
            return [bytes([known]) + encode_window(text, a, b).tobytes() for a, b, known in marked]

        return texts.map(windows, na_action=None)

    windows = documents.select(F.explode(labelled_windows("text")).alias("window")).distinct()
    secret = F.substring("window", 1, 1) == F.lit(b"\x01")
    examples = [
        np.stack([np.frombuffer(row.window, np.uint8) for row in rows])
        for kind in (secret, ~secret)
        if (rows := windows.where(kind).orderBy(F.xxhash64("window")).limit(findings).collect())
    ]
    if len(examples) < 2:
        return None
    examples = np.concatenate(examples)
    return train(examples[:, 1:], examples[:, 0].astype(np.float32), RECALL)


def secret_spans(text, network: CharNetwork | None):
    """Column of ``kind:start:end`` strings (code points, end exclusive) for a text column; null counts as empty."""

    @F.pandas_udf("array<string>")
    def spans(texts: pd.Series) -> pd.Series:
        found = find_secrets([text or "" for text in texts], network)
        return pd.Series([[f"{kind}:{start}:{end}" for start, kind, end in row] for row in found], dtype=object)

    return spans(text)


def without_secrets(text, network: CharNetwork | None, replacement: str = "[secret]"):
    """Column with every finding, or run of overlapping findings, replaced; null stays null."""

    @F.pandas_udf("string")
    def redacted(texts: pd.Series) -> pd.Series:
        out = []
        for text, spans in zip(texts, find_secrets([text or "" for text in texts], network)):
            parts, at, covered = [], 0, 0
            for start, _, end in spans:
                if start >= covered:
                    parts += [text[at:start], replacement]
                at = covered = max(covered, end)
            out.append(text if not spans else "".join([*parts, text[at:]]))
        return pd.Series(out, dtype=object)

    return redacted(text)


def scan_secrets(documents: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id`` and ``secrets``, the findings of ``secret_spans``.

    Columns other than ``doc_id`` and ``text`` are ignored. A null or empty text
    has no findings; repeated rows are scanned alike.
    """
    return documents.select("doc_id", secret_spans(F.col("text"), train_network(documents)).alias("secrets"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, a digest of the rules' findings, and all findings, for every row of ``documents``."""

    def of_kind(kind: str):
        return F.filter("secrets", lambda span: span.startswith(f"{kind}:"))

    by_rules = F.filter("secrets", lambda span: ~span.startswith("likely:"))
    return scan_secrets(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("bigint").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(F.concat_ws(",", by_rules), 256).alias("base_sha256"),
        F.concat_ws(",", "secrets").alias("spans"),
    )
