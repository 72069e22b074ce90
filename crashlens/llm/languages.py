"""Language identification by multinomial logistic regression on character n-grams.

Texts become TF-IDF vectors of hashed runs of one to three characters. The model
is trained by follow-the-regularised-leader with elastic-net penalties, which
leaves most weights at zero (McMahan and others, 2013), and its confidence is
calibrated by a temperature on labelled texts it was not trained on.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, text_chunks

BUCKETS = 1 << 16
UNKNOWN = "und"


class LanguageModel(NamedTuple):
    """Languages in order, inverse document frequencies, weights by n-gram and language, temperature."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float


def count_ngrams(text: str, size: int = 1 << 20) -> np.ndarray:
    """How often each hashed run of one to three lower-cased characters occurs in the whole text."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for start in range(0, len(text), size):
        part = text[start:start + size + 2].lower()
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
        runs = codes
        for length in (1, 2, 3):
            if length > 1:
                runs = runs[:-1] * np.uint64(0x110000) + codes[length - 1:]
            mixed = (runs + np.uint64(length)) * np.uint64(0x9E3779B97F4A7C15)
            counts += np.bincount((mixed >> np.uint64(48)).astype(np.int64), minlength=BUCKETS)
    return counts


def weigh(counts: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams present in a text and their TF-IDF weights, scaled to length 1."""
    present = np.flatnonzero(counts)
    values = (1 + np.log(counts[present])) * idf[present]
    return present, values / max(np.sqrt(values @ values), 1e-12)


def softmax(scores: np.ndarray) -> np.ndarray:
    odds = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return odds / odds.sum(axis=-1, keepdims=True)


def train_weights(rows: list[tuple[np.ndarray, np.ndarray]], labels: list[int], classes: int,
                  epochs: int = 3, rate: float = 1.0, l1: float = 0.01, l2: float = 0.01) -> np.ndarray:
    """Follow the regularised leader over sparse rows; l1 and l2 weigh the two penalties."""
    leader = np.zeros((BUCKETS, classes))
    squares = np.zeros((BUCKETS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((1 + np.sqrt(n)) / rate + l2)

    for _ in range(epochs):
        for (present, values), label in zip(rows, labels):
            z, n = leader[present], squares[present]
            now = weights(z, n)
            error = softmax(values @ now)
            error[label] -= 1
            gradient = np.outer(values, error)
            grown = n + gradient ** 2
            leader[present] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * now
            squares[present] = grown
    return weights(leader, squares)


def document_frequencies(docs: DataFrame) -> np.ndarray:
    """Number of documents that hold each hashed n-gram, over all rows."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, dtype=np.int64)
        for texts in text_chunks(batch.column(0) for batch in batches):
            for text in texts:
                found += count_ngrams(text) > 0
        present = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(present), pa.array(found[present])], ["ngram", "n"])

    frequencies = np.zeros(BUCKETS)
    rows = docs.select("text").mapInArrow(count, "ngram long, n long").groupBy("ngram").agg(F.sum("n"))
    for ngram, n in rows.collect():  # at most BUCKETS rows
        frequencies[ngram] = n
    return frequencies


def first_four_fifths(labels: np.ndarray) -> np.ndarray:
    """Marks the first four fifths of the places of each label, rounded up."""
    marks = np.zeros(len(labels), dtype=bool)
    for label in np.unique(labels):
        places = np.flatnonzero(labels == label)
        marks[places[:-(-4 * len(places) // 5)]] = True
    return marks


def train_language_model(labelled: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Learn from (doc_id, text, lang) rows; rows without a text or language teach nothing.

    Document frequencies cover all rows. The regression is fitted on about
    `sample_rows` of them, divided evenly over the languages, four fifths of each
    language for the weights and the rest for the temperature.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = dict(labelled.groupBy("lang").count().collect())
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(BUCKETS), np.zeros((BUCKETS, 0)), 1.0)
    idf = np.log((1 + sum(sizes.values())) / (1 + document_frequencies(labelled))) + 1
    shares = F.create_map(*[F.lit(x) for lang in languages
                            for x in (lang, sample_rows / len(languages) / sizes[lang])])
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    # Not the draw: among the rows it selects, those of large languages have the smallest.
    order = F.xxhash64(F.lit("order"), "doc_id", "text")

    @F.arrow_udf("struct<present: array<int>, counts: array<int>>")
    def ngrams(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_chunks(columns):
            present, counts = [], []
            for text in texts:
                all_counts = count_ngrams(text)
                present.append(np.flatnonzero(all_counts).astype(np.int32))
                counts.append(all_counts[present[-1]].astype(np.int32))
            kind = pa.list_(pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(present, kind), pa.array(counts, kind)], ["present", "counts"])

    sample = labelled.where(draw < shares[F.col("lang")]).select(
        order.alias("order"), "lang", ngrams("text").alias("n")).select("order", "lang", "n.*").toArrow()
    sample = sample.sort_by("order")
    rows = []
    for present, counts in zip(sample["present"], sample["counts"]):
        full = np.zeros(BUCKETS, dtype=np.int64)
        full[present.values.to_numpy()] = counts.values.to_numpy()
        rows.append(weigh(full, idf))
    labels = np.array([languages.index(lang) for lang in sample["lang"].to_pylist()], dtype=int)
    fitted = first_four_fifths(labels)
    weights = train_weights([row for row, fit in zip(rows, fitted) if fit], labels[fitted].tolist(), len(languages))
    scores = np.array([values @ weights[present] for (present, values), fit in zip(rows, fitted) if not fit])
    truth = labels[~fitted]

    def loss(temperature: float) -> float:
        return -np.log(softmax(scores / temperature)[np.arange(len(truth)), truth] + 1e-12).mean()

    temperature = min(np.geomspace(0.05, 20, 121), key=loss) if len(truth) else 1.0
    return LanguageModel(languages, idf, weights, float(temperature))


def predict_language(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Language and confidence (0 to 1) of a text column, as a struct of `lang` and `score`.

    A text that is NULL or has no letter, or any text under a model without
    languages, is `und` with score 0.
    """
    shipped = spark.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages, idf, weights, temperature = shipped.value
        for texts in text_chunks(columns):
            found = []
            for text in texts:
                if not languages or not any(map(str.isalpha, text)):
                    found.append((UNKNOWN, 0.0))
                    continue
                present, values = weigh(count_ngrams(text), idf)
                chances = softmax(values @ weights[present] / temperature)
                best = int(chances.argmax())
                found.append((languages[best], float(chances[best])))
            langs, scores = zip(*found)
            yield pa.StructArray.from_arrays(
                [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return predict(text)


def held_out(key: Column) -> Column:
    """Whether a document is kept from training: a third of all keys, by their checksum."""
    return F.coalesce(F.crc32(key.cast("string")) % 3 == 1, F.lit(False))


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """`docs` without texts that have no letter or whose language is doubtful.

    The model learns from the labelled rows of `docs`. Without any, all rows stay.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs
    guess = predict_language(docs.sparkSession, F.col("text"), model)
    return docs.where((guess["lang"] != UNKNOWN) & (guess["score"] >= least_score))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, by a model that learns from the labelled two thirds of them."""
    docs = documents(spark, data_dir)
    apart = held_out(F.col("doc_id"))
    model = train_language_model(docs.where(~apart))
    return docs.select("doc_id", apart.alias("held_out"),
                       predict_language(spark, F.col("text"), model).alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), F.col("guess.score").alias("score"))
