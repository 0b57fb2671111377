"""Finding personal data by weak supervision.

Fixed patterns find e-mail addresses, IP addresses, card numbers and international
phone numbers; these spans always count. Wider patterns propose further candidates (other numbers,
names, keys). Nobody has labelled them, so several simple labelers vote on each:
its format, gazetteers, words before it that announce or contradict personal data, and
what it is joined to. Expectation-maximisation over the counts of vote patterns estimates how reliable
each labeler is and so how likely each candidate is personal. A naive Bayes classifier trained on
those estimates, over all candidates, then decides from a candidate's shape and
surroundings.

Texts are read once. Only vote patterns and feature counts, both bounded in number, reach the
Spark driver.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.session import run_folder
from tollgate.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("key", "name", "number")
FEATURES = 1 << 12
CONTEXT = 40

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Gazetteers: forms of address and common given names.
TITLES = ("Dr", "Frau", "Herr", "Madame", "Miss", "Monsieur", "Mr", "Mrs", "Ms", "Señor", "Señora")
GIVEN_NAMES = ("Alexander", "Alice", "Ana", "Andrea", "Anna", "Carlos", "Carmen", "Charles", "David", "Elena", "Elizabeth",
               "Emma", "Hans", "James", "Jean", "John", "José", "Juan", "Laura", "Louis", "Lucas", "Maria", "María", "Marie",
               "Martin", "Mary", "Michael", "Patricia", "Paul", "Peter", "Pierre", "Robert", "Sofia", "Thomas", "William")
# Words that announce personal data, and words that announce other numbers and codes.
CUES = re.compile(r"\b(?:account|address|anschrift|born|call|card|contact|correo|email|geboren|iban|key|mail|mobile|name|nombre|"
                  r"passport|password|phone|secret|ssn|tel|telefon|teléfono|téléphone|token)\b", re.IGNORECASE)
COUNTER_CUES = re.compile(r"\b(?:build|copyright|isbn|issn|licen[cs]e|order|page|price|total|version)\b|[$€£#=]\s*$", re.IGNORECASE)

NAME = re.compile(rf"\b(?:(?:{'|'.join(TITLES)})\b\.? (?=[^\W\d_])|(?=(?:{'|'.join(GIVEN_NAMES)}) ))[A-ZÀ-Þ][\w'-]+(?: [A-ZÀ-Þ][\w'-]+)?")
NUMBER = re.compile(r"(?<![\w.,-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
KEY = re.compile(r"\b(?=[0-9]*[A-Za-z])(?=[A-Za-z]*[0-9])[A-Za-z0-9]{16,}\b")
PERSONAL_FORMAT = re.compile(r"[0-9]{3}-[0-9]{2}-[0-9]{4}|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}|AKIA[A-Z0-9]{16}")
NO, YES, ABSTAIN = "0", "1", "-"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        host = MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            free = host.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """The spans that the fixed patterns find: kind, start and end, by kind and then start."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m.group())) <= 15]
    return found


def votes(kind: str, text: str, start: int, end: int) -> str:
    """One vote of each labeler on a span: format, gazetteer, cue, counter-cue, joined to other text."""
    span, before = text[start:end], text[max(0, start - CONTEXT):start]
    words = span.split()
    looks = YES if kind in KINDS or PERSONAL_FORMAT.fullmatch(span) else NO if span.isdigit() else ABSTAIN
    listed = ABSTAIN if kind != "name" else YES if set(words) & set(GIVEN_NAMES) else NO if len(words) < 2 else ABSTAIN
    joined = text[end:end + 1].isalnum() or text[end:end + 1] in ("/", "=", "_") or before[-1:] in ("/", "=", "_")
    return "".join((looks, listed, YES if CUES.search(before) else ABSTAIN, NO if COUNTER_CUES.search(before) else ABSTAIN,
                    NO if joined else ABSTAIN))


def features(kind: str, text: str, start: int, end: int) -> list[int]:
    """Hashed features of a span: its shape, length, and the word and character around it."""
    shape = re.sub("[0-9]+", "9", re.sub(r"[^\W\d_]+", "a", text[start:min(end, start + CONTEXT)]))
    before = text[max(0, start - CONTEXT):start].split()
    named = (f"shape {shape}", f"length {(end - start).bit_length()}", f"before {before[-1].lower() if before else ''}",
             f"after {text[end:end + 1]}")
    return [zlib.crc32(f"{kind} {n}".encode(errors="replace")) % FEATURES for n in named]


def candidate_spans(text: str, fixed: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Further spans that may be personal, none overlapping a fixed one or one another."""
    found = [(k, *m.span()) for k, p in zip(ADDED_KINDS, (KEY, NAME, NUMBER), strict=True) for m in p.finditer(text)]
    kept, taken = [], sorted((a, b) for _, a, b in fixed)
    starts = np.array([a for a, _ in taken])
    reach = np.maximum.accumulate([b for _, b in taken]) if taken else starts
    free = 0
    for kind, a, b in sorted(found, key=lambda s: (s[1], s[0])):
        below = np.searchsorted(starts, b)
        if a >= free and not (below and reach[below - 1] > a):
            kept.append((kind, a, b))
            free = b
    return kept


def _scan(text: str | None) -> list[dict]:
    text = text or ""
    fixed = fixed_spans(text)
    spans = [(*s, True) for s in fixed] + [(*s, False) for s in sorted(candidate_spans(text, fixed))]
    return [{"kind": k, "start": a, "end": b, "fixed": known, "votes": votes(k, text, a, b), "features": features(k, text, a, b)}
            for k, a, b, known in spans]


def labeler_estimates(patterns: dict[str, int], steps: int = 100, prior_votes: float = 20.0) -> dict[str, float]:
    """For each vote pattern the chance that its spans are personal, by expectation-maximisation.

    Each labeler is right at a rate of its own whenever it votes, and labelers err independently.
    Before any evidence a span is as likely personal as not, and a labeler counts as right in four
    of five of ``prior_votes`` votes, which settles which of the two groups is the personal one.
    """
    if not patterns:
        return {}
    names, n = list(patterns), np.array(list(patterns.values()), float)
    cast = np.array([[(v == YES) - (v == NO) for v in p] for p in names], float)  # 1, -1 or 0 by pattern and labeler
    right = np.full(cast.shape[1], 0.8)
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-cast @ np.log(right / (1 - right))))
        agreed = np.where(cast > 0, chance[:, None], np.where(cast < 0, 1 - chance[:, None], 0))
        right = (n @ agreed + 0.8 * prior_votes) / (n @ np.abs(cast) + prior_votes)
        right = right.clip(0.5, 0.999)  # no labeler is worse than a coin
    return dict(zip(names, chance.tolist(), strict=True))


def _train(spans: DataFrame) -> np.ndarray:
    """Log odds by feature, and of the prior in the last place, from the labelers' estimates over all spans."""
    chances = labeler_estimates({r.votes: r["count"] for r in spans.groupBy("votes").count().collect()})  # at most 3^5 rows
    personal = F.coalesce(*[F.when(F.col("votes") == v, F.lit(p)) for v, p in chances.items()], F.lit(0.0))
    counted = (spans.select(personal.alias("p"), F.explode(F.concat("features", F.array(F.lit(FEATURES)))).alias("feature"))
               .groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect())
    yes, no = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    for r in counted:
        yes[r.feature], no[r.feature] = r.yes, r.no
    odds = np.log((yes + 1) / (yes[-1] + 2)) - np.log((no + 1) / (no[-1] + 2))
    odds[-1] = np.log((yes[-1] + 1) / (no[-1] + 1))
    return odds


def personal_data(docs: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id and spans of every document: an array of kind, start, end (code points, end exclusive) and fixed.

    Spans are ordered by kind, the fixed ones first, then start. NULL and empty texts have none; every
    row gives a row. ``folder`` is a new shared folder for the found spans.
    """
    @F.pandas_udf("array<struct<kind: string, start: long, end: long, fixed: boolean, votes: string, features: array<int>>>")
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([_scan(t) for t in texts], dtype=object)

    docs.select(F.col(id_col).alias("id"), scan(text_col).alias("spans")).write.parquet(folder)
    found = docs.sparkSession.read.parquet(folder)
    odds = _train(found.select(F.explode("spans").alias("s")).select("s.votes", "s.features"))

    @F.pandas_udf("array<boolean>")
    def personal(batch: pd.Series) -> pd.Series:
        return pd.Series([[odds[list(f)].sum() + odds[-1] > 0 for f in each] for each in batch], dtype=object)

    judged = found.withColumn("personal", personal(F.transform("spans", lambda s: s["features"])))
    kept = F.filter(F.arrays_zip("spans", "personal"), lambda z: z["spans"]["fixed"] | z["personal"])
    return judged.select(F.col("id").alias(id_col), F.transform(kept, lambda z: F.struct(
        z["spans"]["kind"].alias("kind"), z["spans"]["start"].alias("start"), z["spans"]["end"].alias("end"),
        z["spans"]["fixed"].alias("fixed"))).alias("spans"))


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each fixed kind, a digest of the fixed spans, and all spans of every document."""
    found = personal_data(read_table(spark, data_dir, "documents"), run_folder(spark, "personal-data"))
    fixed = F.filter("spans", lambda s: s["fixed"])
    counts = [F.size(F.array_remove(F.transform("spans", lambda s: s["kind"] == F.lit(kind)), False)).cast("long").alias(f"n_{kind}")
              for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(_written(fixed), 256).alias("base_sha256"), _written(F.col("spans")).alias("spans"))
