"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a piece of text has exactly one encoding, so it is enough to
keep each prefix's last token: the one that ends there and that merging would
never join with the last token before it.  Following these tokens back from the
end gives the encoding.  Longer texts continue from the prefixes already known,
and after an edit only the surroundings are worked out again (``EncodedText``).

Tables are encoded and decoded in tasks, each distinct word once per worker.
Null texts are empty and have no ids; empty tables, repeated rows and rows
without an id give the rows they came as; columns besides the id and the text
are ignored.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from ahocorasick import Automaton
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Letters and numbers that came after Unicode 16, which the vocabularies' own split rule does not know.
LATER = (
    r"\u0558\u058B\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE\uA7CF\uA7D2\uA7D4\uA7DD\uA7E2\uA7F1\uAB6C\uAB6D"
    r"\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7\U00010ED9-\U00010EEE\U00011B0A"
    r"\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1\U0001246F\U00012475-\U0001247F\U00012550-\U00012686"
    r"\U00016EA0-\U00016EB8\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2\U0001B123-\U0001B128"
    r"\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF"
    r"\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2\U0001E6E4\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4"
    r"\U0001E6FE\U0001E6FF\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479\U0003D000-\U0003FC3F"
)
LETTER, NUMBER = rf"[\p{{L}}--[{LATER}]]", rf"[\p{{N}}--[{LATER}]]"

# The split rule of the vocabularies: no token crosses from one piece to the next.
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?{LETTER}+| ?{NUMBER}+| ?[[^\s\p{{L}}\p{{N}}]||[{LATER}]]+|\s+(?!\S)|\s+", regex.V1
)

# A space before a word always begins a piece.
WORD_SPACE = re.compile(r" (?=\S)")

CACHED_WORDS = 1 << 20
CACHED_PAIRS = 1 << 20
SLICE_BYTES = 1 << 20


class Encoder:
    """A vocabulary of byte strings by merge rank, which is also their id."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            self.ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.longest = max(map(len, self.ranks))
        # Finds all tokens in a string with one character per byte.
        self.finder = Automaton()
        for token, rank in self.ranks.items():
            self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()
        self.halves: dict[int, tuple[int, int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge makes this one."""
        if token not in self.halves:
            data = self.tokens[token]
            splits = ((self.ranks.get(data[:cut]), self.ranks.get(data[cut:])) for cut in range(1, len(data)))
            known = ((left, right) for left, right in splits if left is not None and right is not None)
            self.halves[token] = next(
                pair for pair in known if max(pair) < token and self._stay_apart(*pair, token)
            )
        return self.halves[token]

    def _stay_apart(self, left: int, right: int, limit: int) -> bool:
        """Whether no merge of a rank below ``limit`` joins the end of one token with the start of the next.

        Takes both tokens apart in the reverse order of their merges and looks
        at the two parts that touch.  A part can only be joined before it
        merges with its own other half; of equal merges the left one comes first.
        """
        left_until = right_until = limit
        while True:
            joined = self.ranks.get(self.tokens[left] + self.tokens[right], limit)
            if joined < left_until and joined < right_until:
                return False
            if len(self.tokens[max(left, right)]) == 1:
                return True
            if left > right:
                left_until, left = left, self._halves(left)[1]
            else:
                right_until, right = right + 1, self._halves(right)[0]

    def _follows(self, left: int, right: int) -> bool:
        """Whether merging leaves two neighbouring tokens as they are."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= CACHED_PAIRS:
                self.pairs.clear()
            known = self.pairs[left, right] = self._stay_apart(left, right, len(self.ranks))
        return known

    def last_tokens(self, data: bytes, known: Sequence[int] = (), rest: Sequence[int] = (), same: int = 0) -> array:
        """The last token of every prefix of one piece.

        ``known`` are those of its first prefixes.  After an edit, ``rest`` are
        the former ones of its last prefixes, whose last ``same`` bytes have not
        changed: once enough prefixes end as before, so do all others.
        """
        last, follows = array("i", known), self._follows
        done, agreed = len(last), 0
        for end, (token, size) in self.finder.iter(data.decode("latin-1"), max(0, done - self.longest + 1)):
            if end == done and (size > end or follows(last[end - size], token)):
                last.append(token)
                done += 1
                if same:
                    left = len(data) - done
                    agreed = agreed + 1 if left < same and token == rest[-left - 1] else 0
                    if left and agreed > self.longest:
                        last.extend(rest[-left:])
                        break
        return last

    def follow_back(self, last: Sequence[int]) -> list[int]:
        """The ids of a piece, from its prefixes' last tokens."""
        ids, end = [], len(last)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return ids[::-1]

    def _piece(self, piece: str) -> bytes:
        return array("I", self.follow_back(self.last_tokens(piece.encode()))).tobytes()

    def _word(self, text: str) -> bytes:
        ids = self.words.get(text)
        if ids is None:
            if text.removeprefix(" ").isalpha() or len(pieces := PIECES.findall(text)) < 2:
                ids = self._piece(text)
            else:
                ids = b"".join(map(self._word, pieces))
            if len(text) < 100:
                if len(self.words) >= CACHED_WORDS:
                    self.words.clear()
                self.words[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as little-endian unsigned 32-bit integers."""
        first, *words = WORD_SPACE.split(text)
        return self._word(first) + b"".join([self._word(" " + word) for word in words])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class EncodedText:
    """A text that keeps its ids up to date while it is edited."""

    def __init__(self, encoder: Encoder, text: str = ""):
        self.encoder = encoder
        self.pieces: list[str] = []
        self.last: list[array] = []
        self.replace(0, 0, text)

    @property
    def text(self) -> str:
        return "".join(self.pieces)

    @property
    def ids(self) -> list[int]:
        return [token for last in self.last for token in self.encoder.follow_back(last)]

    def append(self, text: str) -> None:
        size = sum(map(len, self.pieces))
        self.replace(size, size, text)

    def replace(self, start: int, stop: int, new: str) -> None:
        """Put ``new`` in place of the characters from ``start`` to ``stop``.

        Pieces that end two characters before the edit stay, since splitting
        looks no further ahead.  So do all pieces from the first one behind the
        edit that begins where one began before.
        """
        begins = np.cumsum([0, *map(len, self.pieces)]).tolist()
        first = max(0, int(np.searchsorted(begins, start - 2, "right")) - 1)
        text = self.text
        edited = text[:start] + new + text[stop:]
        moved, old_begins = len(new) - (stop - start), {begin: i for i, begin in enumerate(begins) if begin >= stop}
        pieces, at, until = [], begins[first], len(self.pieces)
        while at < len(edited):
            if at >= start + len(new) and at - moved in old_begins:
                until = old_begins[at - moved]
                break
            pieces.append(PIECES.match(edited, at)[0])
            at += len(pieces[-1])
        self.last[first:until] = self._encode_again(pieces, self.pieces[first:until], self.last[first:until])
        self.pieces[first:until] = pieces

    def _encode_again(self, pieces: list[str], old: list[str], last: list[array]) -> list[array]:
        """Last tokens of new pieces; each takes over what it shares with the old piece of its place."""
        found = []
        for i, piece in enumerate(pieces):
            data, before = piece.encode(), old[i].encode() if i < len(old) else b""
            shared = len(os.path.commonprefix([data, before]))
            same = len(os.path.commonprefix([data[shared:][::-1], before[shared:][::-1]]))
            known = last[i][:shared] if shared else ()
            found.append(self.encoder.last_tokens(data, known, last[i] if same else (), same))
        return found


@lru_cache(1)
def encoder(path: str) -> Encoder:
    """The Python worker's encoder, kept from task to task."""
    return Encoder(path)


def _convert(rows: DataFrame, source: str, target: str, convert: Callable[[object], bytes]) -> DataFrame:
    """Replace the column ``source`` by the bytes made of it, as ``target``; other columns stay."""
    kept = [field for field in rows.schema if field.name != source]

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, made, size = 0, [], 0
            for row, value in enumerate(batch.column(source)):
                made.append(convert(value.as_py()))
                size += len(made[-1])
                if size >= SLICE_BYTES or row == len(batch) - 1:
                    others = [batch.column(field.name).slice(first, len(made)) for field in kept]
                    yield pa.RecordBatch.from_arrays([*others, pa.array(made, pa.binary())], [*(field.name for field in kept), target])
                    first, made, size = row + 1, [], 0

    return rows.mapInArrow(task, StructType([*kept, StructField(target, BinaryType())]))


def encode_texts(documents: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids) of every text; ids are little-endian unsigned 32-bit integers."""
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    return _convert(texts, "text", "ids", lambda text: encoder(ranks).encode(text))


def decode_ids(encoded: DataFrame, ranks: str) -> DataFrame:
    """Replace the ids of every row by ``data``, the bytes that they stand for."""
    return _convert(encoded, "ids", "data", lambda ids: encoder(ranks).decode(ids))


def byte_pair_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and digest of every document's ids, and digest of the bytes decoded from them."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    encoded = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    digests = encoded.select(F.col("id").alias("doc_id"), n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, ranks).withColumn("decoded_sha256", F.sha2("data", 256)).drop("data")
