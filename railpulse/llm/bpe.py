"""Exact byte-pair encoding in linear time, and decoding, for word-level vocabularies with end-of-word marks.

The encoder does not replay merges. An Aho-Corasick automaton finds every vocabulary token inside a word;
encoding goes from left to right with the longest token, steps back to a shorter one where two neighbours
could not have come out of the merges next to each other, and never tries a position twice. Whether two
tokens are compatible follows from the merge table and is kept in a table as pairs come up. Decoding looks
ids up in one string of all tokens by their offsets.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Callable
from functools import lru_cache

import ahocorasick
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railpulse.llm.text import text_udf

#: The printable character that stands for each byte value in byte-level vocabularies: printable bytes stand
#: for themselves, the others take the code points from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_OTHERS = [b for b in range(256) if b not in _PRINTABLE]
BYTE_SYMBOLS = [chr(b) if b in _PRINTABLE else chr(256 + _OTHERS.index(b)) for b in range(256)]

SYMBOL_TABLE = dict(enumerate(BYTE_SYMBOLS))

WORD_END = "</w>"
#: Added to the code point of a word's last symbol, so that it differs from the same symbol inside a word.
LAST = 0x1000


class WordEncoder:
    """Encodes and decodes texts as the tokenizers library does with the given word-level BPE file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model = spec["model"]
        vocab: dict[str, int] = model["vocab"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

        # Ranks number the tokens in the order in which merges make them; single symbols come first.
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        made = {left + right for left, right in merges}
        tokens = sorted((t for t in vocab if t not in made and t not in self.special), key=vocab.__getitem__)
        rank = {t: i for i, t in enumerate(tokens)}
        self.parts: list[tuple[int, int]] = [(i, i) for i in range(len(tokens))]
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in merges:
            pair = (rank[left], rank[right])
            if left + right not in rank:
                rank[left + right] = len(tokens)
                tokens.append(left + right)
                self.parts.append(pair)
            self.merged.setdefault(pair, rank[left + right])
        self.id_of = [vocab[t] for t in tokens]

        self.pairs = _Pairs(lambda left, right: self.apart(left, right, len(tokens)))
        self.finder = ahocorasick.Automaton()
        usable = [True] * len(tokens)
        for i, token in enumerate(tokens):
            left, right = self.parts[i]
            if left != i:
                usable[i] = usable[left] and usable[right] and self.apart(left, right, i)
            if usable[i]:
                self.finder.add_word(self.symbols(token), (len(self.symbols(token)), i))
        self.finder.make_automaton()

        # Offset table: token with id i is text[starts[i]:starts[i + 1]].
        by_id = {i: t for t, i in vocab.items()} | {i: t for t, i in self.special.items()}
        self.starts, parts, at = [0], [], 0
        for i in range(max(by_id) + 1):
            parts.append(by_id.get(i, ""))
            at += len(parts[-1])
            self.starts.append(at)
        self.all_tokens = "".join(parts)

    @staticmethod
    def symbols(token: str) -> str:
        if token.endswith(WORD_END) and len(token) > len(WORD_END):
            return token[: -len(WORD_END) - 1] + chr(ord(token[-len(WORD_END) - 1]) + LAST)
        return token

    def apart(self, left: int, right: int, before: int) -> bool:
        """Whether merges of a rank under ``before`` keep the border between two tokens.

        The merges that form both tokens are undone, latest first. A merge across the border that is due
        earlier than the one last undone would have joined the two sides.
        """
        while True:
            joint = self.merged.get((left, right))
            if joint is not None and joint < before:
                return False
            inner_left, inner_right = self.parts[left][1], self.parts[right][0]
            if inner_left == left and inner_right == right:
                return True
            # On equal rank the left one forms first, so the right one is undone first.
            if left > right:
                before, left = left, inner_left
            else:
                before, right = right + 1, inner_right

    def encode_word(self, word: str) -> list[int]:
        symbols = word.encode().decode("latin-1").translate(SYMBOL_TABLE)
        symbols = symbols[:-1] + chr(ord(symbols[-1]) + LAST)
        tokens = [token for _, (_, token) in self.finder.iter_long(symbols)]
        if not all(map(self.pairs.__getitem__, zip(tokens, tokens[1:]))):
            tokens = self.backtrack(symbols)
        return [self.id_of[t] for t in tokens]

    def backtrack(self, word: str) -> list[int]:
        """Ranks of the tokens of a word where the longest ones don't all go together."""
        fits: list[list[tuple[int, int]]] = [[] for _ in word]
        for end, found in self.finder.iter(word):
            fits[end + 1 - found[0]].append(found)  # ascending length
        out, lengths = [], []
        dead = [False] * (len(word) + 1)
        at, n = 0, len(word)
        while at < n:
            while fits[at]:
                length, token = fits[at][-1]
                if not dead[at + length] and (not out or self.pairs[out[-1], token]):
                    out.append(token)
                    lengths.append(length)
                    at += length
                    break
                fits[at].pop()
            else:
                # Nothing goes on from here: close the position and shorten the token before it.
                dead[at] = True
                out.pop()
                at -= lengths.pop()
        return out

    def words_of(self, chunk: str) -> list[str]:
        if not chunk.isascii():
            # Letters are lower-cased one by one, so a final sigma has no form of its own.
            chunk = unicodedata.normalize("NFC", chunk).replace("Σ", "σ")
        return self.words.findall(chunk.lower())

    def encode_chunk(self, chunk: str) -> list[int]:
        if any(map(chunk.__contains__, self.special)):
            parts = self.specials.split(chunk)
            return [i for p in parts for i in ([self.special[p]] if p in self.special else self.encode_chunk(p))]
        return [i for word in self.words_of(chunk) for i in self.encode_word(word)]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text. White space is never part of a token, so chunks between spaces are apart."""
        return [i for chunk in text.split(" ") for i in self.encode_chunk(chunk)]

    def decode(self, ids: list[int]) -> str:
        """The tokens of ``ids`` joined by spaces, as the library gives them for files without a decoder."""
        text, starts = self.all_tokens, self.starts
        return " ".join([text[starts[i] : starts[i + 1]] for i in ids])


class TextDigest(dict):
    """Digests of a text's ids and of what they decode to.

    Words recur, so the ids and decoded tokens of a bounded number of them are kept, both for the chunks
    between spaces, of which this dictionary holds those seen, and for the words that chunks are made of.
    """

    def __init__(self, encoder: WordEncoder, keep: int = 250_000):
        super().__init__()
        self.encoder = encoder
        self.keep = keep
        self.words: dict[str, tuple[int, str, str]] = {}

    def describe(self, ids: list[int]) -> tuple[int, str, str]:
        return len(ids), " ".join(map(str, ids)), self.encoder.decode(ids)

    def __missing__(self, chunk: str) -> tuple[int, str, str]:
        if len(self) >= self.keep:
            self.clear()
        if any(map(chunk.__contains__, self.encoder.special)):
            found = self.describe(self.encoder.encode_chunk(chunk))
        else:
            parts = []
            for word in self.encoder.words_of(chunk):
                part = self.words.get(word)
                if part is None:
                    if len(self.words) >= self.keep:
                        self.words.clear()
                    part = self.words[word] = self.describe(self.encoder.encode_word(word))
                parts.append(part)
            found = parts[0] if len(parts) == 1 else _joined(parts)
        self[chunk] = found
        return found

    def of(self, text: str) -> tuple[int, str, str]:
        count, ids, decoded = _joined([x for x in map(self.__getitem__, text.split(" ")) if x[0]])
        return count, hashlib.sha256(ids.encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()


def _joined(parts: list[tuple[int, str, str]]) -> tuple[int, str, str]:
    if not parts:
        return 0, "", ""
    counts, ids, decoded = zip(*parts)
    return sum(counts), " ".join(ids), " ".join(decoded)


class _Pairs(dict):
    """Whether two tokens can stand next to each other, filled as pairs come up and bounded in size."""

    def __init__(self, known: Callable[[int, int], bool], keep: int = 500_000):
        super().__init__()
        self.known = known
        self.keep = keep

    def __missing__(self, pair: tuple[int, int]) -> bool:
        if len(self) >= self.keep:
            self.clear()
        found = self[pair] = self.known(*pair)
        return found


@lru_cache(maxsize=2)
def _word_encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


@lru_cache(maxsize=2)
def _text_digest(tokenizer_json: str) -> TextDigest:
    return TextDigest(_word_encoder(tokenizer_json))


def _shared_file(docs: DataFrame, path: str):
    with open(path, encoding="utf-8") as f:
        return docs.sparkSession.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_file: str, text_col: str = "text", into: str = "ids") -> DataFrame:
    """Add the token ids of every text as array column ``into``; a null text has no ids."""
    shared = _shared_file(docs, tokenizer_file)
    udf = text_udf("ids array<int>", lambda texts: [(_word_encoder(shared.value).encode(t or ""),) for t in texts])
    return docs.withColumn(into, udf(F.col(text_col))["ids"])


def decode(docs: DataFrame, tokenizer_file: str, ids_col: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the text that ids in ``ids_col`` decode to; null ids decode to the empty text."""
    shared = _shared_file(docs, tokenizer_file)

    def run(rows: list) -> list[tuple]:
        return [(_word_encoder(shared.value).decode([] if r is None else list(r)),) for r in rows]

    return docs.withColumn(into, text_udf("decoded string", run)(F.col(ids_col))["decoded"])


def round_trip_digest(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> Column:
    """``n_tokens, ids_sha256, decoded_sha256`` of every text, encoded and decoded in one pass."""
    shared = _shared_file(docs, tokenizer_file)
    udf = text_udf(
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        lambda texts: [_text_digest(shared.value).of(t or "") for t in texts],
    )
    return udf(F.col(text_col))
