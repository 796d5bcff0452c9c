"""Groups of words that are spelled almost alike, found by a reduced alphabet.

Every letter is hashed to one of a few symbols, by a table that makes all symbols about equally
frequent. Two words that are one edit apart (a letter
inserted, deleted or replaced) have reduced words that are equal or one edit apart as well. So
all reduced words within one edit of a word are generated, which are few because the alphabet
is small, and looked up among the reduced words of the vocabulary. What is found is checked on
the words themselves. The number of symbols follows the size of the vocabulary, so that few
words share a reduced word however large it is.

Reduced words that no word has are dropped before anything is shuffled, by a table of bits whose
size is fixed; in a vocabulary too large for it, more of them reach the join, which is exact.

Reduced words travel as 64-bit sums of one random number per place and symbol. The sum of an
edited word follows from sums over its beginning and its end, so a word of any length costs a
few numbers per letter.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staymart.llm.tables import read
from staymart.llm.text import ascii_lower

LETTERS = r"[A-Za-zÀ-ÿ]+"
MIN_LETTERS = 6
MIN_COUNT = 5
# A word counts as a variant of a near word that is at least so many times as frequent.
TIMES_AS_FREQUENT = 5
LEAST_SYMBOLS = 4
# Bits of the table of known reduced words (8 MB).
KNOWN_BITS = 1 << 26
# Keys made at a time, beyond those of a single word.
BLOCK = 1 << 18


def letter_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per run of letters in each text: ``doc_id, word``, with A to Z in lower case.

    NULL and texts without letters have none.
    """
    runs = F.regexp_extract_all(ascii_lower(F.col(text)), F.lit(LETTERS), F.lit(0))
    return docs.select(F.col(doc_id).alias("doc_id"), F.explode(runs).alias("word"))


def _random(numbers: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit number for each number."""
    mixed = (numbers + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> np.uint64(31))


class Alphabet(NamedTuple):
    """The symbol of every code point, and the number of symbols."""

    symbol_of: np.ndarray
    symbols: int


def balanced_alphabet(letters: dict[str, int], symbols: int) -> Alphabet:
    """Give each letter, most frequent first, to the symbol that stands for the fewest so far."""
    symbol_of = np.zeros(0x110000, np.uint8)
    loads = [(0, symbol) for symbol in range(symbols)]
    for letter in sorted(letters, key=lambda x: (-letters[x], x)):
        load, symbol = heapq.heappop(loads)
        symbol_of[ord(letter)] = symbol
        heapq.heappush(loads, (load + letters[letter], symbol))
    return Alphabet(symbol_of, symbols)


def _reduced(words: Sequence[str], alphabet: Alphabet) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal length together, by their places, as rows of symbols."""
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        size = max(1, BLOCK // (2 * alphabet.symbols * max(1, length)))
        for some in np.split(places, range(size, len(places), size)):
            text = "".join([words[i] for i in some]).encode("utf-32-le", "surrogatepass")
            codes = np.frombuffer(text, np.uint32).reshape(len(some), length)
            yield some, alphabet.symbol_of[codes]


def _place_numbers(places: int, symbols: int) -> np.ndarray:
    """Random numbers by place and symbol."""
    return _random(np.arange(places * symbols, dtype=np.uint64)).reshape(places, symbols)


def reduced_keys(words: Sequence[str], alphabet: Alphabet) -> np.ndarray:
    """The key of each word's own reduced word."""
    keys = np.zeros(len(words), np.uint64)
    for some, letters in _reduced(words, alphabet):
        numbers = _place_numbers(letters.shape[1], alphabet.symbols)
        keys[some] = numbers[np.arange(letters.shape[1]), letters].sum(axis=1, dtype=np.uint64)
    return keys.view(np.int64)


def one_edit_keys(words: Sequence[str],
                  alphabet: Alphabet) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys of each word's reduced word and of all reduced words one edit away, each once.

    Yields blocks of word places and keys.
    """
    for some, letters in _reduced(words, alphabet):
        (count, length), symbols = letters.shape, alphabet.symbols
        places = np.arange(length)
        numbers = _place_numbers(length + 1, symbols)
        own = numbers[places, letters]
        none = np.zeros((count, 1), np.uint64)

        def from_here(sums: np.ndarray) -> np.ndarray:
            return np.hstack([np.cumsum(sums[:, ::-1], axis=1)[:, ::-1], none])

        before = np.hstack([none, np.cumsum(own, axis=1)])
        moved_on = from_here(numbers[places + 1, letters])
        moved_back = from_here(numbers[places[:-1], letters[:, 1:]])[:, :length]
        whole = before[:, -1:]
        replaced = (whole - own)[:, :, None] + numbers[:length]
        inserted = (before + moved_on)[:, :, None] + numbers
        keys = np.hstack([whole, before[:, :-1] + moved_back, replaced.reshape(count, -1),
                          inserted.reshape(count, -1)])
        # Of equal neighbours the last is deleted, and a symbol is inserted behind its equals.
        always = np.ones((count, 1), bool)
        last = np.hstack([letters[:, :-1] != letters[:, 1:], always])[:, :length]
        other = (np.arange(symbols) != letters[:, :, None]).reshape(count, -1)
        new = np.hstack([always, last, other, other, np.repeat(always, symbols, axis=1)])
        yield some[np.nonzero(new)[0]], keys[new].view(np.int64)


def symbols_for(words: int, letters: int) -> int:
    """Symbols that give at least ``words`` different reduced words of ``letters`` letters."""
    symbols = LEAST_SYMBOLS
    while symbols ** letters < words:
        symbols += 1
    return symbols


def _known(keys: DataFrame) -> np.ndarray:
    """A table of ``KNOWN_BITS`` bits that has the bit of every key."""
    bit = F.col("key").bitwiseAND(KNOWN_BITS - 1)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    filled = (keys.groupBy(F.shiftright(bit, 6).alias("place")).agg(F.bit_or(one).alias("bits"))
              .toPandas())
    table = np.zeros(KNOWN_BITS // 64, np.int64)
    table[filled["place"]] = filled["bits"]
    return table.view(np.uint64)


def near_words(vocabulary: DataFrame, symbols: int) -> DataFrame:
    """All ordered pairs of words one edit apart: ``id, other, other_n``.

    ``vocabulary`` is stored and has distinct words: ``id, word, n``.
    """
    letters = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).groupBy("letter")
    alphabet = balanced_alphabet(dict(letters.count().collect()), symbols)

    @F.pandas_udf("long")
    def own_key(words: pd.Series) -> pd.Series:
        return pd.Series(reduced_keys(words.tolist(), alphabet))

    filed = vocabulary.select(own_key("word").alias("key"), F.col("id").alias("other_id"),
                              F.col("word").alias("other"),
                              F.col("n").alias("other_n")).checkpoint()
    known = vocabulary.sparkSession.sparkContext.broadcast(_known(filed))

    def neighbourhoods(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for places, keys in one_edit_keys(batch["word"].tolist(), alphabet):
                bits = keys.view(np.uint64) & np.uint64(KNOWN_BITS - 1)
                there = known.value[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)
                some = there.astype(bool)
                yield pd.DataFrame({"id": ids[places[some]], "key": keys[some]})

    looked_up = vocabulary.select("id", "word").mapInPandas(neighbourhoods, "id long, key long")
    found = looked_up.join(filed, "key").where(F.col("id") != F.col("other_id"))
    return (found.join(vocabulary.select("id", "word"), "id")
            .where(F.levenshtein("word", "other", 1) == 1).select("id", "other", "other_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one: ``word, root``.

    Every round doubles the steps taken. A form is several times as frequent as its word, so
    chains are short and never close.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        moved = roots.join(ahead, "root", "left").checkpoint()
        if moved.where(F.col("ahead").isNotNull()).isEmpty():
            return roots
        roots = moved.select("word", F.coalesce("ahead", "root").alias("root"))


def spelling_groups(words: DataFrame, word: str = "word", min_letters: int = MIN_LETTERS,
                    min_count: int = MIN_COUNT, times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """The frequent form of every word, and the root that its forms lead to.

    ``words`` has one row per occurrence in the column ``word``; NULL and other columns are
    ignored. Words of fewer letters or occurrences are left out. Returns one row per word:
    ``word, form, root, n, n_near, form_n``. The form is the most frequent word one edit away
    (of equally frequent ones the first in code-point order) if it is ``times`` as frequent,
    else NULL. A word without a form is its own root. Without words there are no rows.
    """
    counted = (words.select(F.col(word).alias("word"))
               .where(F.char_length("word") >= min_letters)
               .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
    vocabulary = counted.withColumn("id", F.monotonically_increasing_id()).checkpoint()
    pairs = near_words(vocabulary, symbols_for(vocabulary.count(), min_letters))
    near = pairs.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.struct((-F.col("other_n")).alias("order"), F.col("other").alias("word")))
        .alias("first"))
    frequent = -F.col("first.order") >= times * F.col("n")
    judged = (vocabulary.join(near, "id", "left")
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      F.when(frequent, F.col("first.word")).alias("form"),
                      F.when(frequent, -F.col("first.order")).alias("form_n"))).checkpoint()
    roots = _roots(judged.where(F.col("form").isNotNull()))
    return (judged.join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                    "form_n"))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Spelling groups of all words in the table ``documents``."""
    return spelling_groups(letter_runs(read(spark, root, "documents")))
