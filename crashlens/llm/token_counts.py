"""Token counts of texts under a byte-pair vocabulary, by rank-synchronous merging.

Different words of a batch of texts are laid out as one ragged array of symbols.
In every step each word applies its own best-ranked pair, at all places at once;
when no pair is left, a word's tokens are its remaining symbols.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.inputs import documents, text_chunks

SPACE = "▁"  # the vocabulary's sign for a space
NONE = np.int64(2 ** 31)


class Merges(NamedTuple):
    """A vocabulary as sorted arrays: pairs of symbols, what they merge to, and each piece's rank."""

    characters: dict[str, int]
    pairs: np.ndarray
    merged: np.ndarray
    ranks: np.ndarray
    space_runs: list[int]  # tokens of a run of 0, 1, 2 ... spaces; a longest run starts anew


def read_merges(model_file: str) -> Merges:
    """Read the merge table of a SentencePiece BPE model that has byte fallback."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    ids = {model.id_to_piece(i): i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
    longest = max(len(piece) for piece in ids if not piece.strip(SPACE))
    words = {piece: i for piece, i in ids.items() if len(piece) == 1 or piece.strip(SPACE)}
    if any(SPACE in piece[1:] for piece in words):
        raise ValueError("only vocabularies that join spaces with nothing but a following word")
    scores = np.array([model.get_score(i) for i in range(model.get_piece_size())])
    ranks = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
    pairs = sorted((words[piece[:cut]] * len(scores) + words[piece[cut:]], i)
                   for piece, i in words.items() for cut in range(1, len(piece))
                   if piece[:cut] in words and piece[cut:] in words)
    keys, merged = np.array(pairs, dtype=np.int64).T
    return Merges({piece: i for piece, i in words.items() if len(piece) == 1},
                  keys.copy(), merged.copy(), ranks,
                  [0, 1, *(len(model.encode(" " * n)) for n in range(1, longest - 1))])


def merge_words(words: list[str], merges: Merges) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each word, and whether its first character stayed a token of its own.

    A character outside the vocabulary never merges and counts as its UTF-8 bytes.
    """
    size = len(merges.ranks)
    text = "".join(words)
    codes = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)
    different, place = np.unique(codes, return_inverse=True)
    known = np.array([merges.characters.get(chr(code), -1) for code in different], dtype=np.int64)
    width = np.array([1 if symbol >= 0 else len(chr(code).encode())
                      for code, symbol in zip(different, known)], dtype=np.int64)
    symbols, weights = known[place], width[place]
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    tokens = np.bincount(owner, weights=weights, minlength=len(words)).astype(np.int64)
    first = np.full(len(words), True)

    def rank_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        key = np.where((left >= 0) & (right >= 0), left * size + right, -1)
        at = np.minimum(np.searchsorted(merges.pairs, key), len(merges.pairs) - 1)
        found = merges.pairs[at] == key
        return np.where(found, merges.ranks[merges.merged[at]], NONE), merges.merged[at]

    while len(symbols) > 1:
        rank, merged = rank_pairs(symbols[:-1], symbols[1:])
        rank[owner[:-1] != owner[1:]] = NONE
        rank, merged = np.append(rank, NONE), np.append(merged, 0)
        begins = np.append(True, owner[1:] != owner[:-1])
        starts = np.flatnonzero(begins)
        runs = np.diff(np.append(starts, len(owner)))
        best = np.repeat(np.minimum.reduceat(rank, starts), runs)
        chosen = (rank == best) & (rank < NONE)
        at = np.flatnonzero(chosen)
        if not len(at):
            break
        # Of overlapping places, such as both pairs in "aaa", every second one waits.
        run = np.cumsum(np.append(True, np.diff(at) != 1))
        order = np.arange(len(at)) - np.searchsorted(run, run)
        at = at[order % 2 == 0]
        symbols[at] = merged[at]
        tokens -= np.bincount(owner[at], minlength=len(words))
        first[owner[at[begins[at]]]] = False
        keep = best < NONE
        keep[at + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return tokens, first


def token_count(spark: SparkSession, text: Column, model_file: str,
                cached_words: int = 250_000) -> Column:
    """Number of tokens of a text column; NULL and empty texts have none.

    Special strings inside a text are plain text, and no begin or end token is added.
    """
    merges = spark.sparkContext.broadcast(tuple(read_merges(model_file)))

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table, known = Merges(*merges.value), {"": (1, True)}
        for texts in text_chunks(columns):
            # A text starts with a space of its own, so one space comes before every element.
            split = [text.replace(SPACE, " ").split(" ") if text else [] for text in texts]
            if len(known) > cached_words:
                known = {"": (1, True)}
            new = list({word for words in split for word in words}.difference(known))
            for i in range(0, len(new), 20_000):
                part = new[i:i + 20_000]
                tokens, alone = merge_words([SPACE + word for word in part], table)
                known.update(zip(part, zip(tokens.tolist(), alone.tolist())))
            counts = [sum([known[word][0] for word in words]) for words in split]
            for i, words in enumerate(split):
                if "" in words:
                    counts[i] -= joined_spaces(words, known, table.space_runs)
            yield pa.array(counts, pa.int64())

    return count(text)


def joined_spaces(words: list[str], known: dict[str, tuple[int, bool]], runs: list[int]) -> int:
    """Tokens saved because lone spaces join with their neighbours."""
    lone = "".join("s" * known[word][1] + "w" * (word != "") for word in words)
    return sum(len(run) - len(run) // len(runs) - runs[len(run) % len(runs)]
               for run in re.findall("s+", lone))


def count_document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None,
                          limit: int = 4096) -> DataFrame:
    """Bytes and `piece_bpe_32k` tokens of every document, and whether they exceed `limit`."""
    model_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return documents(spark, data_dir).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), model_file).alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
