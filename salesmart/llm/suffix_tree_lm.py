"""Language-model scores from a probabilistic suffix tree.

The model predicts a text byte by byte: its words with A-Z in lower case, a space after each, and an
end. A context of up to ``DEPTH`` bytes becomes a node if it makes up at least ``LEAST_SHARE`` of the
corpus and its next-byte distribution diverges from that of the context one byte shorter. Distributions
are smoothed by interpolating with the shorter context's. Scoring uses the longest context in the tree;
for that, the tree is turned into an automaton whose state after each byte is that context.

Counts cover every training text. Tasks count whole substrings, Spark adds them up, and only contexts
above the share are gathered: at most ``DEPTH / LEAST_SHARE``, whatever the size of the corpus.

Below these common contexts the tree goes on inside words: a longer context reaches back to the start of its
word. It is kept if it was seen ``LEAST_SEEN`` times, however large the corpus, and passes the divergence
test, so this part grows with the corpus. It stays in a table. What it adds to the log probability of a word
depends on the word alone, so it is worked out once for each distinct word and looked up with the word's
frequency.

Beside it stands a word-frequency baseline. Frequent words, of which there can be at most
``FREQUENT_WORDS``, are looked up in a broadcast table, all others by a join.

Null counts as empty, and an empty text is just its end. Null ids are part of the training rows. Without
training rows every byte is equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.common import scratch, stored, text_of

DEPTH = 6
LEAST_SHARE = 2.0 ** -17
LEAST_DIVERGENCE = 0.002
DISCOUNT = 0.75
#: Contexts inside a word: how often one must be seen, and the longest word, in bytes, that has them.
LEAST_SEEN = 4
LONGEST_WORD = 64
#: Up to so many contexts inside words are sent to all tasks; more are joined by a shuffle.
SENT_CONTEXTS = 500_000
FREQUENT_WORDS = 1 << 18
#: Bytes scored one after another; the parts of a text are scored side by side.
PART = 512
SLICE_BYTES = 4 << 20
#: Distinct substrings that a task holds before it passes their counts on.
HELD = 2_000_000

_START = b"\n" * DEPTH
#: Lower case for A-Z, a space for white space.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz     ")


def words_of(text: str | None) -> list[bytes]:
    """The words in UTF-8. On bytes, both steps treat ASCII letters and white space only."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def spelled(words: list[bytes]) -> bytes:
    return b" ".join([*words, b"\n"])


def _pieces(texts: pa.Array) -> list[pa.Array]:
    """The texts in binary, null as empty, in arrays of about ``SLICE_BYTES``."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    step = np.cumsum(pc.binary_length(texts).to_numpy()) // SLICE_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
    return [texts[start:end] for start, end in zip(cuts, cuts[1:])]


def _bytes_of(texts: pa.Array) -> tuple[memoryview, np.ndarray]:
    """The bytes of all texts of a ``large_binary`` array, and where in them each text starts and ends."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    return memoryview(data or b"")[offsets[0]:offsets[-1]], offsets - offsets[0]


def spelled_all(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The same as :func:`spelled` for all texts of a piece: their bytes in a row, and where each ends."""
    data, offsets = _bytes_of(pc.binary_join_element_wise(texts, *(pa.scalar(x, pa.large_binary()) for x in (b" \n", b""))))
    data = np.frombuffer(bytearray(data).translate(_PLAIN), np.uint8)
    kept = data != 32
    kept[1:] |= kept[:-1].copy()  # the first space after a word
    last = offsets[1:] - 1
    data[last], kept[last] = 10, True
    return data[kept], np.cumsum(np.add.reduceat(kept, offsets[:-1], dtype=np.int64)) if len(texts) else last


def words_in(spelling: np.ndarray) -> pa.Array:
    """All words of spelled texts."""
    gap = (spelling == 32) | (spelling == 10)
    at = np.flatnonzero(gap)
    ends = (at - np.arange(len(at)))[spelling[at] == 32]
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(spelling[~gap])])


def _substrings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``DEPTH`` before it as one number, newest byte lowest, and how often it occurs."""
    data = b"".join([_START + t for t in texts])
    # Eight bytes from every place on, read as one number; the last of them is dropped.
    codes = np.ndarray(len(data) - DEPTH, ">u8", data + b"\0", strides=(1,)).astype(np.uint64) >> np.uint64(8)
    real = np.ones(len(data), bool)
    ends = np.cumsum([len(t) + DEPTH for t in texts])
    real[(ends[:, None] - np.arange(1, DEPTH + 1)).ravel()] = False  # these reach into the next text
    return np.unique(codes[real[:len(codes)]], return_counts=True)


def _sliced(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    """Lists of texts of about ``SLICE_BYTES`` together."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size > SLICE_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(codes, kind="stable")
    codes, counts = codes[order], counts[order]
    first = np.flatnonzero(np.r_[True, codes[1:] != codes[:-1]])
    return codes[first], np.add.reduceat(counts, first)


def _count_substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = []
    flush = lambda: pa.RecordBatch.from_arrays([held[0][0].view(np.int64), held[0][1]], ["code", "n"])
    for batch in batches:
        for texts in _sliced(spelled(words_of(t.as_py())) for t in batch.column("text")):
            held.append(_substrings(texts))
            if sum(len(codes) for codes, _ in held) > 2 * HELD:
                held = [_merged(held)]
                if len(held[0][0]) > HELD:
                    yield flush()
                    held = []
    if held:
        held = [_merged(held)]
        yield flush()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words of training texts with their number, words of other texts with 0."""
    for batch in batches:
        training = batch.column("training")
        for texts, times in (batch.column("text").filter(training), 1), (batch.column("text").filter(pc.invert(training)), 0):
            counts = pa.chunked_array([words_in(spelled_all(piece)[0]) for piece in _pieces(texts)]).value_counts()
            yield pa.RecordBatch.from_arrays([counts.field("values"), pc.multiply(counts.field("counts"), times)], ["word", "n"])


class Automaton(NamedTuple):
    """``symbol`` of each byte; by state and symbol, the next state and log10 of the probability."""

    symbol: np.ndarray
    after: np.ndarray
    chance: np.ndarray


def build(levels: list[tuple[np.ndarray, np.ndarray]], least_divergence: float = LEAST_DIVERGENCE) -> Automaton:
    """From (context and next byte as one number, count) for contexts of 0, 1, 2, ... bytes, sorted by number."""
    seen = (levels[0][0] & 255).astype(np.int64) if levels else np.zeros(0, np.int64)
    other, pad = len(seen), len(seen) + 1  # bytes not seen in training; filling behind a text
    symbol = np.full(256, other, np.uint8 if pad < 256 else np.int16)
    symbol[seen] = np.arange(len(seen))
    shorter_codes, shorter = np.zeros(1, np.int64), np.full((1, other + 1), 1 / 256)
    known = []  # per depth: contexts, distributions, retained
    for depth, (codes, n) in enumerate(levels):
        context = codes >> 8
        first = np.flatnonzero(np.r_[True, context[1:] != context[:-1]]) if len(codes) else np.zeros(0, np.int64)
        if not len(first):
            break
        row = np.cumsum(np.r_[False, context[1:] != context[:-1]])
        total, kinds, names = np.add.reduceat(n, first), np.diff(np.r_[first, len(codes)]), context[first]
        base = shorter[np.searchsorted(shorter_codes, names & ((1 << 8 * max(depth - 1, 0)) - 1))]
        chance = base * (DISCOUNT * kinds / total)[:, None]
        chance[row, symbol[codes & 255]] += (n - DISCOUNT) / total[row]
        apart = (chance[:, :other] * np.log(chance[:, :other] / base[:, :other])).sum(1)
        known.append((names, chance, (apart >= least_divergence) | (depth == 0)))
        shorter_codes, shorter = names, chance
    if not known:
        known = [(np.zeros(1, np.int64), shorter, np.ones(1, bool))]
    # States: contexts that are kept and all that lead to them.
    names = [k[0][k[2]] for k in known]
    for depth in range(len(names) - 1, 0, -1):
        names[depth - 1] = np.union1d(names[depth - 1], names[depth] >> 8)
    start = np.cumsum([0, *map(len, names)])
    after = np.zeros((start[-1], pad + 1), np.int32)
    chance = np.zeros((start[-1], pad + 1), np.float32)
    fall = np.zeros(start[-1], np.int64)
    for depth, own in enumerate(names):
        at = np.arange(start[depth], start[depth + 1])
        if depth:
            after[at], chance[at] = after[fall[at]], chance[fall[at]]
        contexts, rows, kept = known[depth]
        place = np.minimum(np.searchsorted(contexts, own), len(contexts) - 1)
        real = (contexts[place] == own) & kept[place]
        chance[at[real], :pad] = np.log10(rows[place[real]])
        if depth + 1 < len(names):
            child = np.arange(start[depth + 1], start[depth + 2])
            parent = start[depth] + np.searchsorted(own, names[depth + 1] >> 8)
            letter = symbol[names[depth + 1] & 255]
            fall[child] = after[parent, letter] if depth else 0
            after[parent, letter] = child
    return Automaton(symbol, after, chance)


def score(model: Automaton, texts: list[bytes]) -> np.ndarray:
    """log10 of each text's probability."""
    symbol, after, chance = model
    pad, width = after.shape[1] - 1, after.shape[1]
    # A state is the place where its row starts, so that one sum finds the entry of a state and a symbol.
    after, chance = (after.astype(np.int64) * width).ravel(), chance.ravel()
    scores = [np.zeros(0)]
    for texts in _sliced(texts):
        counts = np.array([-(-len(t) // PART) for t in texts], np.int64)
        ends = np.cumsum(counts)
        flat = np.full((ends[-1], PART), pad, symbol.dtype)
        for text, end, n in zip(texts, ends, counts):
            flat[end - n:end].reshape(-1)[:len(text)] = symbol[np.frombuffer(text, np.uint8)]
        before = np.roll(flat[:, -DEPTH:], 1, axis=0)  # what stands before each part sets its state
        before[ends - counts] = symbol[10]
        state, total = np.zeros(len(flat), np.int64), np.zeros(len(flat))
        for letter in before.T:
            state = after.take(state + letter)
        for letter in np.ascontiguousarray(flat.T):
            state += letter
            total += chance.take(state)
            state = after.take(state)
        scores.append(np.add.reduceat(total, ends - counts))
    return np.concatenate(scores)


def word_chances(model: Automaton, words: pa.Array) -> pa.Array:
    """For each word, ``next, base`` of every byte that has more than ``DEPTH`` bytes of the word and the space
    before it in front of it: the byte and log10 of its chance. The space after the word counts as its last byte."""
    space, none = pa.scalar(b" ", pa.large_binary()), pa.scalar(b"", pa.large_binary())
    data, offsets = _bytes_of(pc.binary_join_element_wise(none, words.cast(pa.large_binary()), none, space))
    data = np.frombuffer(data, np.uint8)
    flat, starts, sizes = model.symbol[data], offsets[:-1], np.diff(offsets)
    found, real = np.zeros(len(flat), np.float32), np.zeros(len(flat), bool)
    longest_first = np.argsort(-sizes, kind="stable")
    starts, lengths = starts[longest_first], -sizes[longest_first]
    state = np.zeros(len(words), np.int32)
    for i in range(int(sizes.max(initial=0))):
        own = np.searchsorted(lengths, -i)
        at, state = starts[:own] + i, state[:own]
        letter = flat[at]
        if i > DEPTH:
            found[at], real[at] = model.chance[state, letter], True
        state = model.after[state, letter]
    ends = np.r_[0, np.cumsum(np.maximum(sizes - DEPTH - 1, 0))].astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([data[real].astype(np.int16), found[real]], ["next", "base"]))


def word_gains(words: DataFrame, model: Broadcast, keep: Callable[[DataFrame, str], DataFrame] = stored) -> DataFrame:
    """``word, gain``: what contexts inside words add to the log10 probability of each word of ``word, n``.
    Words are in UTF-8; ``keep`` stores the contexts that the result is read from."""
    @F.arrow_udf("array<struct<next:short,base:float>>")
    def chances(texts: pa.Array) -> pa.Array:
        return word_chances(model.value, texts)

    space = F.lit(" ").cast("binary")
    spelling = F.concat(space, "word", space)
    long = words.select("word", "n", spelling.alias("s")).where(F.length("s").between(DEPTH + 2, LONGEST_WORD + 2))
    # One number for a context and the byte after it: 56 bits of the context's hash, then the byte. The places
    # are worked out again for the second use, since a stored table of them is as large as the texts.
    context = F.xxhash64(F.substring(F.col("s"), F.lit(1), F.col("i") + DEPTH + 1))
    places = (long.select("word", "n", "s", F.posexplode(chances("word")).alias("i", "x"))
              .select("word", "n", F.shiftleft(context, 8).bitwiseOR(F.col("x.next").cast("long")).alias("code"), "x.base"))
    seen = places.where("n > 0").groupBy("code").agg(F.sum("n").alias("n"), F.max("base").alias("base"))
    context, after = F.shiftright("code", 8).alias("context"), F.col("code").bitwiseAND(F.lit(255)).alias("next")
    own = lambda x: (x["n"] - DISCOUNT) / F.col("total")
    chance = lambda x: own(x) + F.col("rest") * F.pow(F.lit(10.0), x["base"])
    contexts = (seen.groupBy(context).agg(F.sum("n").alias("total"), F.collect_list(F.struct(after, "n", "base")).alias("seen"))
                .where(F.col("total") >= LEAST_SEEN).withColumn("rest", DISCOUNT * F.size("seen") / F.col("total")))
    apart = F.aggregate("seen", F.lit(0.0), lambda total, x: total + chance(x) * (F.log(chance(x)) - x["base"] * float(np.log(10))))
    kept = keep(contexts.where(apart >= LEAST_DIVERGENCE).select(
        "context", "rest", F.map_from_entries(F.transform("seen", lambda x: F.struct(x["next"], own(x)))).alias("own")), "word_contexts")
    found = F.coalesce(F.try_element_at("own", after), F.lit(0.0)) + F.col("rest") * F.pow(F.lit(10.0), "base")
    kept = F.broadcast(kept) if kept.count() <= SENT_CONTEXTS else kept
    return places.withColumn("context", context).join(kept, "context").groupBy("word").agg(F.sum(F.log10(found) - F.col("base")).alias("gain"))


def fit(texts: DataFrame, least_share: float = LEAST_SHARE) -> Automaton:
    """The automaton of a ``text`` column."""
    with scratch(texts.sparkSession) as keep:
        level = keep(texts.select("text").mapInArrow(_count_substrings, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")), "substrings")
        total = level.agg(F.sum("n")).first()[0] or 0
        levels = []
        for depth in range(DEPTH, -1, -1):
            level = keep(level.groupBy(F.col("code").bitwiseAND(F.lit((1 << 8 * (depth + 1)) - 1)).alias("code")).agg(
                F.sum("n").alias("n")), "substrings") if depth < DEPTH else level
            context = F.shiftright("code", 8).alias("context")
            common = level.groupBy(context).agg(F.sum("n").alias("all")).where(F.col("all") >= least_share * total)
            # No more than 1 / least_share contexts can be common, so they are sent to all tasks.
            found = level.withColumn("context", context).join(F.broadcast(common), "context").select("code", "n").toPandas().sort_values("code")
            levels.insert(0, (found["code"].to_numpy(np.int64), found["n"].to_numpy(np.int64)))
    return build(levels) if total else build([])


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", folds: int = 10, held: int = 0) -> DataFrame:
    """Per document: id, ``held_out``, token counts, the baseline's and the model's log10 probability."""
    spark = docs.sparkSession
    held_out = F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == held, F.lit(False))
    texts = docs.select(text_of(text_col).alias("text"), (~held_out).alias("training"))
    training = texts.where("training").select("text")
    model = spark.sparkContext.broadcast(fit(training))
    with scratch(spark) as keep:
        words = keep(texts.mapInArrow(_count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
        counts = stored(words.join(word_gains(words, model, keep), "word", "left")
                        .select("word", "n", F.coalesce("gain", F.lit(0.0)).alias("gain")), "word_scores")
    ends = training.count()
    words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    tokens, size = words + ends, words + ends + 0.1 * (distinct + bool(ends) + 1)
    # Each of these words makes up at least 1 / FREQUENT_WORDS of the corpus, so there are no more of them.
    common = counts.where((F.col("n") * FREQUENT_WORDS >= tokens) & (F.length("word") <= 64)).toPandas()
    values = np.c_[np.log10((common["n"].to_numpy(float) + 0.1) / size), common["gain"].to_numpy(float)]
    lookup = spark.sparkContext.broadcast((pa.array(map(bytes, common["word"]), pa.binary()), values))
    end = float(np.log10((ends + 0.1) / size))

    def parts(texts: pa.Array) -> pa.Array:
        spelling, stops = spelled_all(texts)
        starts = np.r_[0, stops[:-1]]
        words = words_in(spelling)
        row = np.repeat(np.arange(len(texts)), np.add.reduceat(spelling == 32, starts, dtype=np.int64) if len(texts) else 0)
        place = pc.index_in(words, value_set=lookup.value[0])
        rare = place.is_null().to_numpy(zero_copy_only=False)
        place, known = place.drop_null().to_numpy(), row[~rare]
        total = lambda x=None: np.bincount(known, x, len(texts))
        base, gain = (total(column[place]) for column in lookup.value[1].T)
        # Each rare word once for a text, with its number.
        names = words.filter(pa.array(rare)).dictionary_encode()
        pairs, times = np.unique(row[rare] * max(len(names.dictionary), 1) + names.indices.to_numpy(), return_counts=True)
        of, name = np.divmod(pairs, max(len(names.dictionary), 1))
        rest = pa.StructArray.from_arrays([names.dictionary.take(pa.array(name)), times.astype(np.int32)], ["word", "n"])
        scores = score(model.value, [spelling[a:b].tobytes() for a, b in zip(starts, stops)])
        return pa.StructArray.from_arrays(
            [np.bincount(row, minlength=len(texts)) + 1, total() + int(ends > 0), base + end, scores + gain,
             pa.ListArray.from_arrays(np.searchsorted(of, np.arange(len(texts) + 1)).astype(np.int32), rest)],
            ["tokens", "known", "base", "score", "rare"])

    @F.arrow_udf("tokens long, known long, base double, score double, rare array<struct<word:binary,n:int>>")
    def run(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([parts(piece) for piece in _pieces(texts)])

    rows = stored(docs.select(F.monotonically_increasing_id().alias("row_id"), F.col(id_col).alias("id"), held_out.alias("held_out"),
                              run(F.col(text_col)).alias("out")).select("row_id", "id", "held_out", "out.*"), "scores")
    rare = rows.select("row_id", F.explode("rare").alias("x")).select("row_id", "x.word", F.col("x.n").alias("times"))
    rest = rare.join(counts, "word", "left").groupBy("row_id").agg(
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / size)).alias("more"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("also"), F.sum(F.col("times") * F.col("gain")).alias("gain"))
    return rows.drop("rare").join(rest, "row_id", "left").select(
        F.col("id").alias(id_col), "held_out", F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("also", F.lit(0))).alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("gain", F.lit(0.0))).alias("score"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder."""
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"))
