"""Harmonic packing of tokenised documents into sequences of fixed capacity.

A document's token ids are cut into pieces whose lengths are exact fractions
capacity / 1, capacity / 2, capacity / 3 and so on, the largest that fits first.
Pieces of one length form a class, and every sequence of a class takes the same
number of them, so sequences are filled class by class from row numbers alone,
with no search for free space. Only the last, incomplete sequence of each class
is left over; these few pieces are packed together at the end.
"""

from __future__ import annotations

import os
import string
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from struct import pack

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, number_rows, text_chunks
from crashlens.session import materialize

MARKS = string.punctuation.replace("'", "")  # an apostrophe may belong to the letters after it
PIECE = "start: long, length: long, ids_crc32: long, doc_tokens: long"


def cut_lengths(tokens: int, capacity: int) -> list[int]:
    """Cut a document into the largest fractions capacity // k that fit, one after another."""
    lengths = [capacity] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        lengths.append(capacity // (capacity // (rest + 1) + 1))
        rest -= lengths[-1]
    return lengths


def byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte: printable ones stay."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in kept]
    return {byte: chr(byte) for byte in kept} | {byte: chr(256 + i) for i, byte in enumerate(others)}


def word_encoder(tokenizer_json: str, cached_words: int = 600_000) -> Callable[[str], bytes]:
    """A function from a text to its token ids, as little-endian unsigned 32-bit integers.

    The vocabulary never joins characters across white space, so each different
    word is tokenised once and remembered. Words of letters only go straight to
    the vocabulary's merges; all others pass through the whole tokenizer. The
    function's `forget` drops the words. A vocabulary that keeps white space or upper
    case is refused.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    joined, apart = (sum((tokenizer.encode(text, add_special_tokens=False).ids for text in texts), [])
                     for texts in (["One \n two"], ["one", "two"]))
    if joined != apart:
        raise ValueError("the vocabulary must drop white space and upper case")
    merges, letters = tokenizer.model, byte_letters()

    def packed(tokens: list) -> bytes:
        return pack(f"<{len(tokens)}I", *[token.id for token in tokens])

    def whole(word: str) -> bytes:
        ids = tokenizer.encode(word, add_special_tokens=False).ids
        return pack(f"<{len(ids)}I", *ids)

    class Words(dict):
        """Words met at least twice, in two generations: when the newer is full, words not used since go.

        Most different words of a text occur once. They leave only a mark in `met`, whose places
        they may share, so that a small memory holds all frequent words.
        """

        def __init__(self) -> None:
            super().__init__()
            self.forget()

        def forget(self) -> None:
            self.clear()
            self.older: dict[str, bytes] = {}
            self.met = bytearray(1 << 21)

        def __missing__(self, word: str) -> bytes:
            ids = self.older.get(word)
            if ids is None:
                ids = self.tokenize(word)
                place = hash(word) % len(self.met)
                if not self.met[place]:
                    self.met[place] = 1
                    return ids
            if 2 * len(self) >= cached_words:
                newer = dict(self)
                self.forget()
                self.older = newer
            self[word] = ids
            return ids

        def tokenize(self, word: str) -> bytes:
            if word.isalpha():
                if word.isascii():  # such letters stand for themselves
                    return packed(merges.tokenize(word.lower()))
                if unicodedata.is_normalized("NFC", word):
                    lower = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
                    if lower.isalpha():
                        return packed(merges.tokenize(lower.encode().decode("latin-1").translate(letters)))
                return whole(word)
            stem = word.rstrip(MARKS)
            # The stem's last letter may end in a combining mark once it is normalised, such as İ.
            if len(stem) < len(word) and unicodedata.normalize("NFC", stem[-1:]).lower().isalpha():
                return self[stem] + self[word[len(stem):]]
            return whole(word)

    words = Words()

    def encode(text: str) -> bytes:
        return b"".join(map(words.__getitem__, text.replace("\n", " ").split(" ")))

    encode.forget = words.forget
    return encode


def encode_pieces(docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int,
                  with_ids: bool = False) -> DataFrame:
    """Tokenise (doc_id, text) rows, end each with `end_id`, and cut them into pieces."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = file.read()
    word_encoder(tokenizer)  # refuses unsuitable vocabularies before any task runs
    # The tasks of a worker share its copy, and with it the tokenizer.
    vocabulary = docs.sparkSession.sparkContext.broadcast({"json": tokenizer})
    fields = PIECE + ", ids: binary" * with_ids

    @F.arrow_udf(f"array<struct<{fields}>>")
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kept, end = vocabulary.value, end_id.to_bytes(4, "little")
        encode = kept["encode"] = kept.get("encode") or word_encoder(kept["json"])
        for texts in text_chunks(columns):
            cuts, ends = [], [0]
            for text in texts:
                ids, start = encode(text) + end, 0
                for length in cut_lengths(len(ids) // 4, capacity):
                    piece = ids[4 * start:4 * (start + length)]
                    cuts.append((start, length, zlib.crc32(piece), len(ids) // 4, piece))
                    start += length
                ends.append(len(cuts))
            names = ["start", "length", "ids_crc32", "doc_tokens", "ids"][:4 + with_ids]
            pieces = pa.StructArray.from_arrays([pa.array(c) for c, _ in zip(zip(*cuts), names)], names)
            yield pa.ListArray.from_arrays(ends, pieces)
        encode.forget()  # or an idle worker would hold the words while later steps need the memory

    return docs.select("doc_id", F.explode(cut("text")).alias("piece")).select("doc_id", "piece.*")


def fill_leftovers(left: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Place `left[length]` pieces of each length; returns (length, number, sequence, offset).

    Each sequence takes the longest pieces that still fit. There are fewer
    lengths than 2 * sqrt(capacity), and less than one sequence of each.
    """
    places, used, sequence = [], dict.fromkeys(left, 0), 0
    while any(used[length] < left[length] for length in left):
        offset = 0
        for length in sorted(left, reverse=True):
            while used[length] < left[length] and offset + length <= capacity:
                places.append((length, used[length], sequence, offset))
                used[length] += 1
                offset += length
        sequence += 1
    return places


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 2,
                   with_ids: bool = False) -> DataFrame:
    """Pack (doc_id, text) rows into sequences of at most `capacity` tokens.

    Returns one row per piece: where it starts in its document, its length, the
    checksum of its ids, its document's tokens, and its sequence and offset there.
    `with_ids` adds the ids themselves, as little-endian unsigned 32-bit integers.
    A NULL or empty text is one piece holding `end_id`; repeated rows are packed
    once each; an empty table gives no pieces.
    """
    spark = docs.sparkSession
    pieces = materialize(encode_pieces(docs, tokenizer_file, capacity, end_id, with_ids))
    counts = dict(pieces.groupBy("length").count().collect())  # one row per class
    classes, leftovers, first = [], {}, 0
    for length in sorted(counts):
        each = capacity // length
        full = counts[length] // each
        classes.append((length, each, full * each, first))
        leftovers[length] = counts[length] - full * each
        first += full
    classes = spark.createDataFrame(classes, "length long, each long, whole long, first long")
    places = spark.createDataFrame(
        [(length, number, first + sequence, offset)
         for length, number, sequence, offset in fill_leftovers(leftovers, capacity)],
        "length long, left long, left_sequence long, left_offset long")
    numbered = number_rows(pieces, "length", ["doc_id", "start"], "number").join(
        F.broadcast(classes), "length").withColumn("left", F.col("number") - F.col("whole"))
    placed = numbered.join(F.broadcast(places), ["length", "left"], "left")
    return placed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        F.coalesce("left_sequence", F.expr("first + number div each")).alias("sequence_id"),
        F.coalesce("left_offset", F.expr("number % each * length")).alias("offset"),
        *["ids"] * with_ids)


def pack_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens of the `word_bpe_49k` vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, data_dir), os.path.join(folder, "word_bpe_49k.json"))
