"""BPE encoding and decoding as streaming transducers.

Encoding follows a tokenizer file of the ``tokenizers`` library: text is put in NFC, white space
becomes a space, letters are lower-cased, and words are split by the file's pattern into bytes that its
merges join. Which tokens a position gets depends only on a bounded number of bytes after it. That
lookahead is computed from the merge list; a word's tokens leave as soon as so many bytes follow them,
so a word of any length needs constant memory. Decoding feeds the bytes of each token to an
incremental UTF-8 decoder, which keeps unfinished characters until their last byte arrives.

What counts as a letter follows the ``regex`` library's Unicode tables; for letters added to Unicode in
recent years the ``tokenizers`` library may split differently. Special tokens written out in a text get their own ids. Null and empty texts give no tokens and decode
to an empty text.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import batched, repeat

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose tokens a worker remembers.
REMEMBERED = 250_000
#: Tokens that the decoder takes at a time.
DECODED = 4096
#: Documents that leave a task together.
SLICE_ROWS = 500
#: Stands for a pair that does not join; ranks after all that do.
_NO_MERGE = (float("inf"), -1)
#: What Unicode counts as white space.
_SPACE = r"\t-\r " + "".join(map(chr, (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it can be seen, else the next from 256 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return [chr(b) if b in seen else chr(next(spare)) for b in range(256)]


def sufficient_lookahead(lengths: list[int], merges: Iterable[tuple[int, int, int]]) -> int:
    """How many bytes after a token can decide whether it stands.

    ``reach[t]`` is how far, from the start of a token t, one must see to know that it stands after the
    merges so far. Merging u and v needs v to stand, and u stands on only if v did not."""
    reach = list(lengths)
    for u, v, joined in merges:
        need = max(reach[u], lengths[u] + reach[v])
        reach[v] = max(reach[v], reach[u] - lengths[u])
        reach[u] = max(reach[u], need)
        reach[joined] = max(reach[joined], need)
    return max((r - n for r, n in zip(reach, lengths)), default=0)


class Codec:
    """The encoder and decoder of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, model = spec["model"]["vocab"], spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", _SPACE))
        self.spaces = regex.compile(f"[{_SPACE}]+")
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.names = {i: t for t, i in (vocab | self.special).items()}
        letters = byte_letters()
        self.inner = [vocab[x] for x in letters]
        self.last = [vocab[x + self.end] for x in letters]
        value = {x: b for b, x in enumerate(letters)}
        bare = {i: t.removesuffix(self.end) if self.end else t for t, i in vocab.items()}
        self.bytes = {i: bytes(value[x] for x in t) + b" " * (t != self.names[i]) for i, t in bare.items()}
        self.bytes |= {i: t.encode() + b" " for t, i in self.special.items()}
        self.lengths = {i: len(t) for i, t in bare.items()}
        self.merges, listed = {}, []
        for rank, (a, b) in enumerate(model["merges"]):
            u, v, joined = vocab[a], vocab[b], vocab[a + b]
            self.merges[u, v] = (rank, joined)
            listed.append((u, v, joined))
        top = max(vocab.values()) + 1
        self.lookahead = sufficient_lookahead([self.lengths.get(i, 1) for i in range(top)], listed)
        self.known: dict[str, tuple[int, ...]] = {}

    def _merged(self, ids: list[int]) -> list[int]:
        """All merges over a short run, lowest rank first and leftmost first."""
        find = self.merges.get
        found = list(map(find, zip(ids, ids[1:]), repeat(_NO_MERGE)))
        while found and (best := min(found)) is not _NO_MERGE:
            i = found.index(best)
            ids[i:i + 2] = [best[1]]
            del found[i]
            # Only the pairs beside the new token change.
            for j in range(max(i - 1, 0), min(i + 1, len(found))):
                found[j] = find((ids[j], ids[j + 1]), _NO_MERGE)
        return ids

    def _merged_long(self, ids: list[int]) -> list[int]:
        """The same over a long run, with a queue of the possible merges."""
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        queue = [(*self.merges[p], i, *p) for i, p in enumerate(zip(ids, ids[1:])) if p in self.merges]
        queue = [(rank, i, joined, u, v) for rank, joined, i, u, v in queue]
        heapq.heapify(queue)
        while queue:
            _, i, joined, u, v = heapq.heappop(queue)
            j = after[i]
            if ids[i] != u or j >= len(ids) or ids[j] != v:
                continue
            ids[i], ids[j], after[i] = joined, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < len(ids) and (m := self.merges.get((ids[a], ids[b]))):
                    heapq.heappush(queue, (m[0], a, m[1], ids[a], ids[b]))
        return [x for x in ids if x >= 0]

    def stream(self, parts: Iterable[bytes], window: int = 4096) -> Iterator[int]:
        """Tokens of one word that arrives in parts; keeps about ``window`` bytes plus the lookahead."""
        held = b""
        for part in parts:
            for start in range(0, len(part), window):
                held += part[start:start + window]
                while len(held) > window + self.lookahead:
                    # The last byte stays outside: it may turn out to be the word's end.
                    done = 0
                    for token in self._merged_long([self.inner[b] for b in held[:-1]]):
                        if done + self.lengths[token] + self.lookahead >= len(held):
                            break
                        done += self.lengths[token]
                        yield token
                    held = held[done:]
        if held:
            ids = [self.inner[b] for b in held[:-1]] + [self.last[held[-1]]]
            yield from self._merged(ids) if len(ids) < 64 else self._merged_long(ids)

    def _word(self, word: str) -> tuple[int, ...]:
        raw = word.encode()
        found = tuple(self.stream([raw]))
        if len(raw) < 64:
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            self.known[word] = found
        return found

    def encode(self, text: str | None) -> list[int]:
        ids: list[int] = []
        known = self.known
        for part in self.specials.split(text or "") if self.specials else [text or ""]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            # Each letter is lower-cased by itself, so a final sigma is like any other.
            plain = self.spaces.sub(" ", unicodedata.normalize("NFC", part)).replace("Σ", "σ").lower()
            for word in self.words.findall(plain):
                ids += known[word] if word in known else self._word(word)
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The text: words with a space after each; broken characters become U+FFFD."""
        decoder = codecs.getincrementaldecoder("utf-8")("replace")
        parts = [decoder.decode(b"".join(part)) for part in batched(map(self.bytes.__getitem__, ids), DECODED)]
        return ("".join(parts) + decoder.decode(b"", True)).removesuffix(" ")

    def decode_names(self, ids: Iterable[int]) -> str:
        """What the library prints for a file without a decoder: the tokens' names, a space between them."""
        return " ".join(map(self.names.__getitem__, ids))


_LOADED: dict[str, Codec] = {}


def codec(name: str) -> Codec:
    """The codec of a file that was shipped with the job, loaded once for each worker."""
    if name not in _LOADED:
        _LOADED[name] = Codec(SparkFiles.get(name))
    return _LOADED[name]


def ship(spark: SparkSession, path: str | None) -> str:
    """Send a tokenizer file to the executors; by default the file in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_texts(docs: DataFrame, text_col: str = "text", tokenizer: str | None = None, ids_col: str = "ids",
                 decoded_col: str = "decoded") -> DataFrame:
    """The documents with their token ids and the text that these decode to.

    Columns of these names that the documents already have are replaced."""
    name = ship(docs.sparkSession, tokenizer)
    packed = docs.select(F.struct("*").alias("row"))
    schema = T.StructType([*packed.schema, T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, SLICE_ROWS) for b in batches for i in range(0, b.num_rows, SLICE_ROWS)):
            row = batch.column("row")
            ids = [codec(name).encode(text) for text in pc.struct_field(row, text_col).to_pylist()]
            columns = [row, pa.array(ids, pa.list_(pa.int32())), pa.array([codec(name).decode(x) for x in ids], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "ids", "decoded"])

    done = packed.mapInArrow(run, schema)
    return done.select("row.*", F.struct("ids", "decoded").alias("out")).withColumns(
        {ids_col: F.col("out.ids"), decoded_col: F.col("out.decoded")}).drop("out")


def token_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  tokenizer: str | None = None) -> DataFrame:
    """Per document: id, ``n_tokens``, and the SHA-256 of its ids and of the library's decoded text."""
    name = ship(docs.sparkSession, tokenizer)

    @F.pandas_udf("n long, ids binary, decoded binary")
    def run(texts: pd.Series) -> pd.DataFrame:
        from hashlib import sha256

        rows = []
        for text in texts:
            ids = codec(name).encode(text)
            rows.append((len(ids), sha256(" ".join(map(str, ids)).encode()).digest(),
                         sha256(codec(name).decode_names(ids).encode()).digest()))
        return pd.DataFrame(rows, columns=["n", "ids", "decoded"])

    return docs.select(F.col(id_col), run(F.col(text_col)).alias("out")).select(
        id_col, F.col("out.n").alias("n_tokens"), F.lower(F.hex("out.ids")).alias("ids_sha256"),
        F.lower(F.hex("out.decoded")).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token digests of all documents of a folder."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"))
