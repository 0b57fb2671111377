"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its hashed character n-grams (runs of
letters; everything else counts as one gap). Each language has several
centroids, found by clustering its labelled texts, so that different kinds
of text in one language keep their own centre. A text gets the language of the nearest
centroid by cosine, and is rejected when it is much farther from it than labelled texts of its length are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.sources.tables import read_table

FEATURE_BITS = 13
FEATURES = 1 << FEATURE_BITS
LONGEST_GRAM = 3
CHARS_AT_ONCE = 1 << 20
TEXTS_AT_ONCE = 256
LENGTHS = FEATURE_BITS + 1  # classes of texts by their number of different n-grams, each twice the one before
FAR_SHARE = 0.05  # of a language's labelled texts of one length that lie farther out than the cosine its limit is set from
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def gram_counts(text: str | None) -> np.ndarray:
    """How often each hashed n-gram (1 to 3 characters) occurs in the whole text; all zero without letters."""
    counts, lettered = np.zeros(FEATURES, np.int64), False
    tail = np.zeros(LONGEST_GRAM - 1, np.uint32)
    for at in range(0, len(text or ""), CHARS_AT_ONCE):
        codes = np.frombuffer(text[at:at + CHARS_AT_ONCE].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = _letters()[codes]
        codes = (codes * letter)[letter | np.r_[tail[-1] != 0, letter[:-1]]]  # any run of other characters is one gap
        if not len(codes):
            continue
        lettered |= bool(codes.any())
        joined = np.concatenate([tail, codes])
        tail = joined[-len(tail):]
        single = gram = joined * np.uint32(0x9E3779B1)
        grams = [single[-len(codes):]]
        for size in range(2, LONGEST_GRAM + 1):
            gram = gram[:-1] * np.uint32(0x01000193) + single[size - 1:]
            grams.append(gram[-len(codes):])
        hashed = np.concatenate(grams) * np.uint32(0x85EBCA6B)
        counts += np.bincount(hashed >> np.uint32(32 - FEATURE_BITS), minlength=FEATURES)
    return counts if lettered else np.zeros(FEATURES, np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """Centroids with their language and the least cosine at which each accepts a text, by the text's length."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    accepts_from: np.ndarray


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.sqrt(counts.astype(np.float32)) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    """The length class of each text, from its counts or its vector."""
    return np.log2(np.maximum(np.count_nonzero(vectors, axis=1), 1)).astype(np.int64)


def usual_cosines(cosines: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For each length class the cosine that nearly all labelled texts of that length reach.

    The cosine to a centre grows with the root of a text's length at most, which gives the limits of
    shorter texts where hardly any are labelled. Longer ones than any labelled take the longest's.
    """
    members = np.bincount(lengths, minlength=LENGTHS)
    enough = np.flatnonzero(members >= max(1, len(lengths) / 100))
    found = np.zeros(LENGTHS)
    found[enough[-1]:] = np.quantile(cosines[lengths == enough[-1]], FAR_SHARE)
    for k in range(enough[-1] - 1, -1, -1):
        found[k] = np.quantile(cosines[lengths == k], FAR_SHARE) if k in enough else found[k + 1] / np.sqrt(2)
    return found


def _cluster(vectors: np.ndarray, clusters: int, steps: int = 15) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from centres far apart; the centroids and each member's cosine to its nearest."""
    centres = [vectors.mean(axis=0)]
    nearest = np.full(len(vectors), -1.0, np.float32)
    for _ in range(min(clusters, len(vectors))):
        nearest = np.maximum(nearest, vectors @ (centres[-1] / np.linalg.norm(centres[-1])))
        centres.append(vectors[np.argmin(nearest)])
    centres = np.array(centres[1:])
    for _ in range(steps):
        own = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[own == k].mean(axis=0) for k in np.unique(own)])
        centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    cosines = vectors @ centres.T
    return centres[np.unique(np.argmax(cosines, axis=1))], cosines.max(axis=1)


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", clusters: int = 4,
                    texts_per_language: int = 2000, slack: float = 0.5) -> LanguageModel:
    """Fit the centroids to labelled texts; rows without a label or a letter teach nothing.

    Document frequencies cover all labelled rows. The centroids are clustered
    from about ``texts_per_language`` rows of each language, chosen by a hash of
    the text. A centroid accepts texts down to ``slack`` times the cosine that its
    language's labelled texts of the same length usually have. Without labelled rows the model knows no
    language and rejects everything.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())

    def frequencies(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, total = np.zeros(FEATURES, np.int64), 0
        for frame in frames:
            for text in frame["text"]:
                counts = gram_counts(text)
                seen += counts > 0
                total += bool(counts.any())
        yield pd.DataFrame({"feature": np.r_[-1, np.arange(FEATURES)], "n": np.r_[total, seen]})

    counted = rows.select("text").mapInPandas(frequencies, "feature int, n long").groupBy("feature").agg(F.sum("n"))
    n = dict(map(tuple, counted.collect()))  # one row for each feature
    idf = np.array([np.log((1 + n.get(-1, 0)) / (1 + n.get(k, 0))) + 1 for k in range(FEATURES)], np.float32)

    sizes = dict(map(tuple, rows.groupBy("lang").count().collect()))  # one row for each language
    share = F.coalesce(*[F.when(F.col("lang") == k, F.lit(texts_per_language / v)) for k, v in sizes.items()], F.lit(0.0))
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))

    def vectors(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), TEXTS_AT_ONCE):
                part = frame.iloc[at:at + TEXTS_AT_ONCE]
                found = _vectors(np.array([gram_counts(t) for t in part["text"]]), idf)
                known = found.any(axis=1)
                yield pd.DataFrame({"lang": part["lang"][known], "vector": [v.tobytes() for v in found[known]]})

    def centroids(frame: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, so that the clusters don't depend on how rows arrive.
        members = np.array([np.frombuffer(v, np.float32) for v in sorted(frame["vector"])])
        found, cosines = _cluster(members, clusters)
        return pd.DataFrame({"lang": frame["lang"].iloc[0], "vector": [v.astype(np.float32).tobytes() for v in found],
                             "usual": [usual_cosines(cosines, _lengths(members))] * len(found)})

    learned = (sample.mapInPandas(vectors, "lang string, vector binary").groupBy("lang")
               .applyInPandas(centroids, "lang string, vector binary, usual array<double>")
               .orderBy("lang", "vector").collect())  # a few rows for each language
    return LanguageModel(idf, np.array([np.frombuffer(r.vector, np.float32) for r in learned]).reshape(-1, FEATURES),
                         tuple(r.lang for r in learned), slack * np.array([r.usual for r in learned]).reshape(-1, LENGTHS))


def identify_language(text: str | Column, model: LanguageModel) -> Column:
    """A struct of lang, score and accepted for each whole text.

    ``lang`` is the language of the nearest centroid and ``score`` the cosine to it
    (0 to 1). NULL and texts without a letter get ``und`` and zero and are not accepted.
    """
    @F.pandas_udf("lang string, score double, accepted boolean")
    def identify(texts: pd.Series) -> pd.DataFrame:
        parts = [pd.DataFrame({"lang": [], "score": [], "accepted": []})]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            counts = np.array([gram_counts(t) for t in texts.iloc[at:at + TEXTS_AT_ONCE]])
            lettered = counts.any(axis=1) & bool(model.languages)
            cosines = _vectors(counts, model.idf) @ model.centroids.T if model.languages else np.zeros((len(counts), 1))
            best = np.argmax(cosines, axis=1)
            score = np.where(lettered, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(float)
            floor = model.accepts_from[best, _lengths(counts)] if model.languages else 0
            parts.append(pd.DataFrame({
                "lang": [model.languages[k] if ok else UNKNOWN for k, ok in zip(best, lettered, strict=True)],
                "score": score, "accepted": lettered & (score >= floor)}))
        return pd.concat(parts[1:] or parts, ignore_index=True)

    return identify(text)


def document_languages(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """id, held_out, lang_pred, score and accepted for every document, learned from the rows not held out.

    Rows for which ``held_out`` is NULL (such as those without an id) teach nothing and count as not held out.
    """
    model = learn_languages(docs.where(~held_out), text_col, lang_col)
    return (docs.select(F.col(id_col), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        identify_language(text_col, model).alias("_found"))
            .select(id_col, "held_out", F.col("_found.lang").alias("lang_pred"), "_found.score", "_found.accepted"))


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a quarter of them, chosen by a checksum of the id, is held out of learning."""
    docs = read_table(spark, data_dir, "documents")
    return document_languages(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2)
