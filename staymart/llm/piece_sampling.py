"""Sampled subword segmentations over a SentencePiece vocabulary, reproducible and lossless.

A text has many segmentations into the vocabulary's pieces. Forward filtering sums up the
weights of all ways to reach each character; sampling backwards from the end by these sums
draws a whole segmentation with the probability that its pieces' weights give it. Draws are
seeded by the row's key, so that a row gets the same pieces in every run and on any executor.

No piece crosses the start of a word, where a space follows another character. So the words of
many texts are filtered side by side, each different word once, and all their occurrences are
sampled side by side, which changes no probability.

Text is taken as it is, without normalisation. Spaces are written as ``▁``, with one more at
the start, and line ends, characters without a piece, and a ``▁`` in the text itself as bytes.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from staymart.llm.tables import read

SEED = 5
SPACE = "▁"
WORD = re.compile(f" +[^ \n{SPACE}]*|[^ \n{SPACE}]+|[\n{SPACE}]")
# The file of the vocabulary, in the folder that the environment variable names.
MODEL = "piece_bpe_32k.model"
MODEL_FOLDER = "TOKENIZER_DIR"
# Characters that are worked on at once. Longer texts are cut at the start of a word.
BATCH_CHARS = 1_000_000
# Merge ranks stand for frequencies as Zipf and Mandelbrot have them.
RANK_SHIFT = 2.7
# Characters after which sums are scaled anew, before they become too small for a float.
RESCALE = 24
# Multipliers for hashes of strings and for draws.
STEP = np.uint64(0x9E3779B97F4A7C15)
MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)


def _draws(numbers: np.ndarray) -> np.ndarray:
    """Uniform draws from [0, 1), each a function of its number alone."""
    x = numbers.copy()
    x ^= x >> np.uint64(30)
    x *= MIX[0]
    x ^= x >> np.uint64(27)
    x *= MIX[1]
    x ^= x >> np.uint64(31)
    return (x >> np.uint64(11)) * 2.0 ** -53


class Vocabulary:
    """The pieces, with their weights and a table of the hashes of their endings.

    Pieces are looked up from their last character backwards, as long as some piece still
    ends in what was read. Characters without a piece get numbers above those of all pieces.
    """

    def __init__(self, model: bytes, temperature: float = 1.0):
        processor = SentencePieceProcessor(model_proto=model)
        self.size = processor.get_piece_size()
        self.bytes = np.array([processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        plain = [i for i in range(self.size) if not (
            processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i)
            or processor.is_unused(i))]
        texts = {i: processor.id_to_piece(i).replace(SPACE, " ") for i in plain}
        self.texts = [texts.get(i, "").encode() for i in range(self.size)]
        for value, i in enumerate(self.bytes):
            self.texts[i] = bytes([value])
        # Runs of spaces have no rank of their own and count as the rarest pieces.
        ranks = np.array([min(-processor.get_score(i), self.size) for i in plain])
        weight = (ranks + RANK_SHIFT) ** (-1 / temperature)
        self.weights = np.zeros(self.size)
        self.weights[plain] = weight / weight.sum()
        self.rarest = float(self.weights[plain].min())
        endings: dict[int, int] = {}
        for i, text in texts.items():
            if "\n" in text:
                continue
            value = 0
            for k, code in enumerate(reversed(list(map(ord, text)))):
                value = (value * int(STEP) + code + 1) % 2 ** 64
                endings[value] = i if k == len(text) - 1 else endings.get(value, -1)
        self.longest = max(map(len, texts.values()), default=1)
        self.hashes = np.array(sorted(endings), dtype=np.uint64)
        self.ids = np.array([endings[int(h)] for h in self.hashes])

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Whether each hash is that of an ending, and the piece that is all of it, or -1."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return self.hashes[at] == hashes, self.ids[at]


class Lattices:
    """The lattices of different words, longest first, laid end to end.

    ``arcs[first[c]:first[c + 1]]`` are the pieces that may end with character ``c``, and
    ``chance`` their probabilities, summed up, given that a piece ends there.
    """

    def __init__(self, vocabulary: Vocabulary, words: Sequence[str]):
        lengths = np.array([len(w) for w in words])
        codes = _codes("".join(words))
        self.ends = np.cumsum(lengths) - 1
        starts = self.ends - lengths + 1
        place = np.arange(len(codes)) - np.repeat(starts, lengths)

        at, hashes, found = np.arange(len(codes)), np.zeros(len(codes), np.uint64), []
        for k in range(vocabulary.longest):
            hashes = hashes * STEP + codes[at - k] + np.uint64(1)
            known, ids = vocabulary.look_up(hashes)
            whole = known & (ids >= 0)
            found.append((at[whole], ids[whole], k + 1, vocabulary.weights[ids[whole]]))
            if not k:  # characters without a piece of their own
                lone = at[~whole]
                found.append((lone, vocabulary.size + codes[lone].astype(np.int64), 1,
                              np.full(len(lone), vocabulary.rarest)))
            more = known & (place[at] > k)
            at, hashes = at[more], hashes[more]

        arriving = np.zeros(len(codes) + 1, np.int64)
        for ends, _, _, _ in found:
            arriving[ends + 1] += 1
        self.first = np.cumsum(arriving)
        free = self.first[:-1].copy()
        self.arcs = np.empty(self.first[-1], np.int64)
        self.sizes = np.empty(len(self.arcs), np.int16)
        weights = np.empty(len(self.arcs))
        for ends, ids, size, weight in found:
            slots = free[ends]
            self.arcs[slots], self.sizes[slots], weights[slots] = ids, size, weight
            free[ends] += 1
        self.chance = self._filter(lengths, starts, weights, vocabulary.longest)

    def _filter(self, lengths, starts, weights, longest) -> np.ndarray:
        """Forward sums, for the nth character of all words at once; returns the chances."""
        sums = np.zeros(len(self.first) - 1)
        chance = np.empty(len(self.arcs))
        for n in range(int(lengths.max(initial=0))):
            here = starts[:np.searchsorted(-lengths, -n)] + n
            arc, last, total = self.first[here], self.first[here + 1], np.zeros(len(here))
            open_ = np.arange(len(here))
            while len(open_):
                slots = arc[open_]
                size = self.sizes[slots]
                before = np.where(size > n, 1.0, sums[here[open_] - size])
                total[open_] += before * weights[slots]
                chance[slots] = total[open_]
                arc[open_] += 1
                open_ = open_[arc[open_] < last[open_]]
            sums[here] = total
            spread = self.first[here + 1] - self.first[here]
            slots = np.repeat(self.first[here] - np.cumsum(spread) + spread, spread) + np.arange(
                spread.sum())
            chance[slots] /= np.repeat(total, spread)
            if n % RESCALE == RESCALE - 1:
                scale = 1 / total
                for k in range(min(longest, n + 1)):
                    sums[here - k] *= scale
        return chance

    def sample(self, words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of one segmentation for each of ``words``: ids in order, and their numbers."""
        left = self.ends[words] + 1
        starts = np.concatenate([[0], self.ends[:-1] + 1])[words]
        active, steps, number = np.arange(len(words)), [], np.zeros(len(words), np.int64)
        while len(active):
            here = left[active] - 1
            draw = _draws(seeds[active] + np.uint64((len(steps) + 1) * int(STEP) % 2 ** 64))
            slot, last = self.first[here], self.first[here + 1] - 1
            waiting = np.flatnonzero((self.chance[slot] <= draw) & (slot < last))
            while len(waiting):
                slot[waiting] += 1
                waiting = waiting[(self.chance[slot[waiting]] <= draw[waiting])
                                  & (slot[waiting] < last[waiting])]
            steps.append((active, self.arcs[slot]))
            left[active] -= self.sizes[slot]
            number[active] += 1
            active = active[left[active] > starts[active]]
        place = np.cumsum(number)
        ids = np.empty(place[-1] if len(place) else 0, np.int64)
        for k, (which, pieces) in enumerate(steps):
            ids[place[which] - 1 - k] = pieces
        return ids, number


def _as_bytes(vocabulary: Vocabulary, ids: np.ndarray, counts: np.ndarray):
    """Replace the numbers of characters without a piece by the pieces of their bytes."""
    lone = np.flatnonzero(ids >= vocabulary.size)
    raw = [chr(c).encode("utf-8", "surrogatepass") for c in (ids[lone] - vocabulary.size).tolist()]
    width = np.ones(len(ids), np.int64)
    width[lone] = [len(r) for r in raw]
    out = np.repeat(ids, width)
    first = np.cumsum(width) - width
    if len(lone):
        where = np.repeat(first[lone] - np.cumsum(width[lone]) + width[lone], width[lone])
        out[where + np.arange(len(where))] = vocabulary.bytes[np.frombuffer(b"".join(raw), np.uint8)]
    total = np.concatenate([[0], np.cumsum(width)])
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return out.astype(np.int32), np.diff(total[bounds])


def _parts(text: str) -> Iterator[tuple[int, str]]:
    """A text in parts of at most ``BATCH_CHARS`` characters, unless a word is longer.

    Where it is cut depends on the text alone.
    """
    start = 0
    while len(text) - start > BATCH_CHARS:
        cut = start + BATCH_CHARS
        while cut > start and not (text[cut] == " " and text[cut - 1] != " "):
            cut -= 1
        if cut == start:
            following = re.compile("(?<! ) ").search(text, start + BATCH_CHARS)
            if not following:
                break
            cut = following.start()
        yield start, text[start:cut]
        start = cut
    yield start, text[start:]


def encode(vocabulary: Vocabulary, texts: Sequence[str | None], keys: Sequence[object],
           seed: int = SEED) -> list[np.ndarray]:
    """Sampled piece ids of each text; none for NULL and empty texts.

    What a text gets depends on itself, its key and ``seed``, not on the texts beside it.
    """
    found: list[list[np.ndarray]] = [[] for _ in texts]
    waiting, chars = [], 0

    def flush() -> None:
        for (row, _, _), ids in zip(waiting, _encode_parts(vocabulary, waiting, keys, seed)):
            found[row].append(ids)
        waiting.clear()

    for row, text in enumerate(texts):
        for start, part in _parts(f" {text}") if text else ():
            if waiting and chars + len(part) > BATCH_CHARS:
                flush()
                chars = 0
            waiting.append((row, start, part))
            chars += len(part)
    flush()
    return [np.concatenate([np.empty(0, np.int32), *ids]) for ids in found]


def _encode_parts(vocabulary: Vocabulary, parts: list[tuple[int, int, str]],
                  keys: Sequence[object], seed: int) -> list[np.ndarray]:
    """Piece ids of parts of texts, given as row, place in the text, and characters."""
    if not parts:
        return []
    numbers: defaultdict[str, int] = defaultdict(count().__next__)
    found: list[int] = []
    sizes = []
    for _, _, part in parts:
        words = WORD.findall(part)
        found.extend(map(numbers.__getitem__, words))
        sizes.append(len(words))
    words = list(numbers)
    order = sorted(range(len(words)), key=lambda i: -len(words[i]))
    rank = np.empty(len(words), np.int64)
    rank[order] = np.arange(len(words))
    lattices = Lattices(vocabulary, [words[i] for i in order])

    counts = np.array(sizes)
    seeds = np.array([xxhash.xxh64_intdigest(str(keys[row]).encode("utf-8", "surrogatepass"), seed)
                      for row, _, _ in parts], np.uint64)
    first = np.array([start for _, start, _ in parts]) - (np.cumsum(counts) - counts)
    place = np.arange(len(found)) + np.repeat(first, counts)
    ids, pieces = lattices.sample(rank[np.array(found)],
                                  _draws_seed(np.repeat(seeds, counts), place))
    totals = np.concatenate([[0], np.cumsum(pieces)])
    bounds = np.concatenate([[0], np.cumsum(counts)])
    ids, lengths = _as_bytes(vocabulary, ids, np.diff(totals[bounds]))
    return np.split(ids, np.cumsum(lengths)[:-1])


def _draws_seed(seeds: np.ndarray, place: np.ndarray) -> np.ndarray:
    """A number for each word of a row, far from those of the words beside it."""
    return (seeds ^ (place.astype(np.uint64) * MIX[1])) * MIX[0]


def decode(vocabulary: Vocabulary, ids: Sequence[int]) -> str:
    """The text that :func:`encode` was given; NULL comes back as an empty text."""
    texts = vocabulary.texts
    return b"".join([texts[i] for i in ids]).decode("utf-8", "surrogatepass")[1:]


def _slices(texts: pd.Series) -> Iterator[slice]:
    """Runs of neighbouring rows with up to ``BATCH_CHARS`` characters, or one longer row."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "")
        if i > start and size + length > BATCH_CHARS:
            yield slice(start, i)
            start, size = i, 0
        size += length
    if start < len(texts):
        yield slice(start, len(texts))


def _loaded(name: str, temperature: float) -> Vocabulary:
    with open(SparkFiles.get(name), "rb") as model:
        return Vocabulary(model.read(), temperature)


def sampled_pieces(spark: SparkSession, key: Column, text: Column, model: str,
                   seed: int = SEED, temperature: float = 1.0) -> Column:
    """Struct of the sampled ``piece_ids`` and whether they decode to the text (``lossless``).

    Above 1, ``temperature`` favours rarer segmentations. ``model`` is the path of a
    SentencePiece model, which is sent to the executors.
    """
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)

    @F.pandas_udf("piece_ids array<int>, lossless boolean")
    def sampled(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        vocabulary = _loaded(name, temperature)
        for keys, texts in batches:
            for rows in _slices(texts):
                some = texts.iloc[rows].tolist()
                ids = encode(vocabulary, some, keys.iloc[rows].tolist(), seed)
                same = [decode(vocabulary, i.tolist()) == (t or "") for i, t in zip(ids, some)]
                yield pd.DataFrame({"piece_ids": pd.Series(ids, dtype=object), "lossless": same})

    return sampled(F.coalesce(key.cast("string"), F.lit("")), text)


def decoded_text(spark: SparkSession, ids: Column, model: str) -> Column:
    """The texts that piece ids stand for."""
    spark.sparkContext.addFile(model)
    name = os.path.basename(model)

    @F.pandas_udf("string")
    def joined(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        vocabulary = _loaded(name, 1.0)
        for batch in batches:
            yield pd.Series([decode(vocabulary, found.tolist()) for found in batch], dtype=object)

    return joined(ids)


def default_model() -> str:
    """The model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ[MODEL_FOLDER], MODEL)


def tokenized(docs: DataFrame, model: str | None = None, doc_id: str = "doc_id",
              text: str = "text") -> DataFrame:
    """Piece ids of every row: ``doc_id``, ``piece_ids``, and whether they decode to the text."""
    spark, path = docs.sparkSession, model or default_model()
    pieces = sampled_pieces(spark, F.col(doc_id), F.col(text), path)
    return (docs.select(F.col(doc_id).alias("doc_id"), pieces.alias("pieces"))
            .select("doc_id", "pieces.piece_ids", F.size("pieces.piece_ids").alias("n_pieces"),
                    "pieces.lossless"))


def document_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Sampled pieces of every document."""
    return tokenized(read(spark, root, "documents"))
