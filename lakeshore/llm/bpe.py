"""Byte-pair encoding and decoding of whole texts as streams.

A word's tokens can change when more of it is read, but only near its end: a
merge reaches left past an unknown symbol only through a chain of later and
later merges. The longest such chain in the merge list gives a sufficient
lookahead (Berglund and van der Merwe 2023). Tokens that end farther than that
from the end of what was read are final, so words of any length are encoded
with a buffer of fixed size.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.tables import documents, map_texts

# Texts are cut at white space into parts of about this many characters.
PART_CHARACTERS = 1 << 20

# Bytes of text whose token ids and decoded text a Python worker holds at a time. They take several times as much.
ENCODED_BYTES = 1 << 20

# Words whose tokens a Python worker remembers at a time.
REMEMBERED_WORDS = 400_000

# The words of a text, as the vocabulary's own tokenizer splits it.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
SPACE = regex.compile(r"\p{White_Space}")

DIGESTS = "n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself, or one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


@dataclass(frozen=True)
class Vocabulary:
    """Tokens by id, the rank of each merge (left, right), and tokens taken from texts as they are."""

    tokens: list[str]
    ids: dict[str, int]
    merges: dict[tuple[str, str], int]
    word_end: str
    whole: dict[str, int]

    @classmethod
    def from_json(cls, text: str) -> Vocabulary:
        """Read the JSON of a lower-casing byte-level tokenizer whose words have an end mark."""
        stored = json.loads(text)
        model = stored["model"]
        whole = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ids = model["vocab"]
        tokens = [""] * (max([*ids.values(), *whole.values()]) + 1)
        for token, i in [*ids.items(), *whole.items()]:
            tokens[i] = token
        merges = {(a, b): rank for rank, (a, b) in enumerate(model["merges"])}
        return cls(tokens, ids, merges, model["end_of_word_suffix"], whole)

    @cached_property
    def lookahead(self) -> int:
        """How many symbols left of an unknown one its value can change the tokens.

        A merge (a, b) carries a difference at the start of b to the start of a.
        The next merge of a chain needs a right part that begins with that a, so
        each merge's reach follows from the merges before it.
        """
        first = {left + right: left for left, right in self.merges}
        reach: dict[str, int] = {}
        for left, right in self.merges:
            before, part = 0, right
            while part is not None:
                before = max(before, reach.get(part, 0))
                part = first.get(part)
            reach[left] = max(reach.get(left, 0), before + len(left))
        return max(reach.values(), default=0)

    def merged(self, symbols: list[str]) -> list[str]:
        """Apply the merges, the earliest in the list first and from the left."""
        symbols = symbols.copy()
        merges, never = self.merges, len(self.merges)
        found = [merges.get(pair, never) for pair in zip(symbols, symbols[1:], strict=False)]
        while found:
            best = min(found)
            if best == never:
                break
            i = found.index(best)
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
            del found[i]
            if i:
                found[i - 1] = merges.get((symbols[i - 1], symbols[i]), never)
            if i < len(found):
                found[i] = merges.get((symbols[i], symbols[i + 1]), never)
        return symbols

    def word_tokens(self, word: str) -> Iterator[str]:
        """The tokens of one word, each given out as soon as no later symbol can change it."""
        symbols = [_SYMBOLS[b] for b in word.encode()]
        symbols[-1] += self.word_end
        held: list[str] = []
        size = 4 * self.lookahead + 4
        for start in range(0, len(symbols), size):
            held += symbols[start : start + size]
            if start + size >= len(symbols):
                break
            stable, tokens = len(held) - self.lookahead, self.merged(held)
            done = 0
            for token in tokens:
                if done + len(token) > stable:
                    break
                yield token
                done += len(token)
            held = held[done:]
        yield from self.merged(held)


_SYMBOLS = byte_symbols()
_BYTES = {s: b for b, s in enumerate(_SYMBOLS)}


class Encoder(dict):
    """Turns texts into token ids; as a dictionary it holds the packed ids of words seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.whole = regex.compile("|".join(map(regex.escape, vocabulary.whole)) or r"(?!)")

    def __missing__(self, word: str) -> bytes:
        ids = self.vocabulary.ids
        packed = np.array([ids[t] for t in self.vocabulary.word_tokens(word)], "<u4").tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = packed
        return packed

    def parts(self, text: str) -> Iterator[np.ndarray]:
        """The text's token ids, in order, in arrays of bounded size."""
        at = 0
        for found in self.whole.finditer(text):
            yield from self._plain(text, at, found.start())
            yield np.array([self.vocabulary.whole[found.group()]], "<u4")
            at = found.end()
        yield from self._plain(text, at, len(text))

    def _plain(self, text: str, start: int, stop: int) -> Iterator[np.ndarray]:
        while start < stop:
            space = SPACE.search(text, min(start + PART_CHARACTERS, stop), stop)
            end = space.start() if space else stop
            part = unicodedata.normalize("NFC", text[start:end]).replace("Σ", "σ").lower()
            yield np.frombuffer(b"".join(map(self.__getitem__, WORDS.findall(part))), "<u4")
            start = end


class Decoder:
    """Turns token ids into text step by step, holding back the bytes of an unfinished character."""

    def __init__(self, pieces: list[bytes], between: bytes = b""):
        self.pieces, self.between = pieces, between
        self.begun = False
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    @classmethod
    def of_tokens(cls, vocabulary: Vocabulary) -> Decoder:
        """Writes the tokens as the vocabulary spells them, one space between them."""
        return cls([t.encode() for t in vocabulary.tokens], b" ")

    @classmethod
    def of_text(cls, vocabulary: Vocabulary) -> Decoder:
        """Writes the encoded text itself, a space after every word."""

        def piece(token: str, i: int) -> bytes:
            if i in vocabulary.whole.values():
                return token.encode() + b" "
            ended = token.endswith(vocabulary.word_end)
            return bytes(_BYTES[c] for c in token.removesuffix(vocabulary.word_end)) + b" " * ended

        return cls([piece(t, i) for i, t in enumerate(vocabulary.tokens)])

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        raw = self.between.join(map(self.pieces.__getitem__, ids))
        if raw and self.begun:
            raw = self.between + raw
        self.begun = self.begun or bool(raw)
        text = self.characters.decode(raw, last)
        if last:
            self.begun = False
            self.characters.reset()
        return text


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer's JSON file from the driver's disk.

    Without a path it is `word_bpe_49k.json` in the folder that the environment
    variable TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return Vocabulary.from_json(file.read())


def token_digests(df: DataFrame, vocabulary: Vocabulary, text: str = "text") -> DataFrame:
    """Replace the text by its token count and digests of the ids and of the decoded ids.

    Ids are hashed as little-endian 32-bit integers. A null text is an empty one.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    workers: dict[str, tuple[Encoder, Decoder]] = {}

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        if not workers:
            workers["own"] = Encoder(shared.value), Decoder.of_tokens(shared.value)
        encoder, decoder = workers["own"]
        counts, ids, decoded = [], [], []
        for raw in texts:
            count, id_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()
            for part in encoder.parts((raw or b"").decode()):
                count += part.size
                id_hash.update(part)
                text_hash.update(decoder.feed(part.tolist()).encode())
            text_hash.update(decoder.feed([], last=True).encode())
            counts.append(count)
            ids.append(id_hash.hexdigest())
            decoded.append(text_hash.hexdigest())
        return {"n_tokens": counts, "ids_sha256": ids, "decoded_sha256": decoded}

    return map_texts(df, text, DIGESTS, rows)


def token_ids(df: DataFrame, vocabulary: Vocabulary, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Replace the text by its token `ids` and by `decoded`, the text that they stand for, or add them to it.

    The decoded text is in lower case, with one space after every word.
    """
    shared = df.sparkSession.sparkContext.broadcast(vocabulary)
    workers: dict[str, tuple[Encoder, Decoder]] = {}

    def rows(texts: list[bytes | None]) -> dict[str, object]:
        if not workers:
            workers["own"] = Encoder(shared.value), Decoder.of_text(shared.value)
        encoder, decoder = workers["own"]
        ids = [np.concatenate([*encoder.parts((t or b"").decode()), np.empty(0, "<u4")]) for t in texts]
        return {"ids": [i.view(np.int32) for i in ids], "decoded": [decoder.feed(i.tolist(), last=True) for i in ids]}

    return map_texts(df, text, "ids array<int>, decoded string", rows, keep_text, ENCODED_BYTES)


def encode_and_decode(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document and decode its ids again.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.
    """
    return token_digests(documents(spark, root).select("doc_id", "text"), read_vocabulary())


def with_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents with their token `ids` and the text that these stand for, `decoded`.

    Columns that had one of these names are replaced.
    """
    vocabulary = read_vocabulary()
    others = [c for c in docs.columns if c.lower() not in ("ids", "decoded")]
    # Each text goes to Python and back once, so it stays out of the row.
    rest = F.struct(*(F.col(f"`{c}`") for c in others if c != "text")).alias("row")
    found = token_ids(docs.select(rest, "text"), vocabulary, keep_text=True)
    return found.select(*("text" if c == "text" else F.col(f"row.`{c}`") for c in others), "ids", "decoded")
