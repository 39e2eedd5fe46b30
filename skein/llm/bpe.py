"""Byte-pair encoding with word ends, by depth-first traversal of a trie.

The encoding of a word can be described by its last token at every prefix: removing the last token
leaves the encoding of a shorter prefix. The last token of a prefix is the one vocabulary entry that
ends there and stands unmerged beside the last token before it. So words that share a prefix share
all states along it. Each task arranges its new distinct words as a trie and walks it depth first;
each shared prefix is encoded once, and finished words are remembered for the texts that follow.

The tokenizer file (JSON, as written by the ``tokenizers`` library) names the vocabulary, the merges,
the special tokens and the suffix that marks the end of a word. Texts are normalised to NFC and lower
case; white space only separates words.

Null and empty texts have no tokens. Each row is encoded by itself, so ties, repeated rows and null
ids need no rule, and nothing is shuffled.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from skein.sources.lines import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
REMEMBERED_WORDS = 500_000
BATCH_TEXTS = 500

# Contractions, letters, single digits, other signs: the words of the tokenizer's own pattern.
_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")

# Unicode tables of Python and of the tokenizers library differ for some rarer scripts, so texts with
# characters beyond Latin letters and common punctuation are split by that library.
_OTHER_SCRIPT = regex.compile("[^\x00-\u024f\u2010-\u2027\u2030-\u203a\u20ac]")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in vocabularies of byte-level tokenizers."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = (b for b in range(256) if b not in plain)
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}
    return [letters[b] for b in range(256)]


class WordEncoder:
    """Encodes and decodes texts with one tokenizer file."""

    def __init__(self, content: str) -> None:
        spec = json.loads(content)
        model = spec["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        by_id = {i: token for token, i in (self.ids | self.specials).items()}
        self.tokens = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.string())
        self.merges = [tuple(pair) for pair in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(self.merges)}
        self.made = {a + b: rank for rank, (a, b) in enumerate(self.merges)}
        self.whole = {token for token in self.ids if self._is_own_encoding(token)}
        self.longest = max(len(t) for t in self.whole)
        self.letters = _byte_letters()
        self.bytes = {letter: byte for byte, letter in enumerate(self.letters)}
        self.library = Tokenizer.from_str(content)
        self.special_pattern = (
            regex.compile("(" + "|".join(map(regex.escape, self.specials)) + ")")
            if self.specials
            else None
        )
        self.words = self._special_words()
        self.stands = lru_cache(maxsize=200_000)(self._stands)

    def _special_words(self) -> dict[str, bytes]:
        return {token: array("i", [i]).tobytes() for token, i in self.specials.items()}

    def _merged(self, symbols: list[str]) -> list[str]:
        """Plain byte-pair merging of a few symbols, lowest rank first, then leftmost."""
        while len(symbols) > 1:
            rank, at = min(
                (self.ranks.get(pair, len(self.ranks)), i)
                for i, pair in enumerate(zip(symbols, symbols[1:]))
            )
            if rank == len(self.ranks):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
        return symbols

    def _symbols(self, token: str) -> list[str]:
        if len(token) > len(self.end) and token.endswith(self.end):
            letters = list(token[: -len(self.end)])
            return [*letters[:-1], letters[-1] + self.end]
        return list(token)

    def _is_own_encoding(self, token: str) -> bool:
        """Whether merging the symbols of a token gives that token back."""
        return self._merged(self._symbols(token)) == [token]

    def _stands(self, before: str, token: str) -> bool:
        """Whether merging leaves two tokens as they are when they meet.

        The merges inside both tokens are undone, latest first. At each step, the symbols that face
        each other would have merged across the border if their rank came before that last merge.
        On equal ranks, the merge further left comes first.
        """
        bound = len(self.ranks)
        while True:
            if self.ranks.get((before, token), len(self.ranks)) < bound:
                return False
            left, right = self.made.get(before, -1), self.made.get(token, -1)
            if left > right:
                bound, before = left, self.merges[left][1]
            elif right >= 0:
                bound, token = right + 1, self.merges[right][0]
            else:
                return True

    def _last_token(self, path: str, states: list[str], ending: str) -> str:
        """Last token of the prefix ``path``; ``states`` has those of all shorter prefixes."""
        size = len(path)
        for start in range(max(0, size - self.longest), size):
            token = path[start:] + ending
            if token in self.whole and (not start or self.stands(states[start], token)):
                return token
        raise ValueError(f"no vocabulary entry ends {path!r}")

    def _learn(self, words: set[str]) -> None:
        """Encode new distinct words together.

        The sorted words are a trie read depth first: each one leaves the path at the end of the prefix
        it shares with the word before, and the states up to there stay as they are.
        """
        path = ""
        states = [""]  # states[n] is the last token of the path's first n letters
        for letters, word in sorted((self._letters(word), word) for word in words):
            shared = 0
            for old, new in zip(path, letters):
                if old != new:
                    break
                shared += 1
            path = letters
            del states[shared + 1 :]
            for size in range(len(states), len(path)):
                states.append(self._last_token(path[:size], states, ""))
            self.words[word] = self._ids_along(path, states)

    def _letters(self, word: str) -> str:
        if word.isascii() and word.isprintable():
            return word
        return "".join([self.letters[b] for b in word.encode("utf-8", "surrogatepass")])

    def _ids_along(self, path: str, states: list[str]) -> bytes:
        """Token ids of a whole word, read backwards from its last token."""
        token = self._last_token(path, states, self.end)
        at = len(path) - len(token) + len(self.end)
        out = [self.ids[token]]
        while at:
            token = states[at]
            out.append(self.ids[token])
            at -= len(token)
        return array("i", reversed(out)).tobytes()

    def _split(self, text: str) -> list[str]:
        """Normalised words of a text without special tokens."""
        if not _OTHER_SCRIPT.search(text):
            return _WORDS.findall(unicodedata.normalize("NFC", text).lower())
        pieces = self.library.pre_tokenizer.pre_tokenize_str(
            self.library.normalizer.normalize_str(text)
        )
        return [bytes(map(self.bytes.__getitem__, piece)).decode("utf-8") for piece, _ in pieces]

    def _pieces(self, text: str) -> list[str]:
        """Words and special tokens of a text, in order; no word can look like a special token."""
        if self.special_pattern is None or not self.special_pattern.search(text):
            return self._split(text)
        out = []
        for part in self.special_pattern.split(text):
            out += [part] if part in self.specials else self._split(part)
        return out

    def encode_batch(self, texts: list[str | None]) -> pa.ListArray:
        """Token ids of each text."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words = self._special_words()
        pieces = [self._pieces(text) if text else [] for text in texts]
        self._learn(set(chain.from_iterable(pieces)) - self.words.keys())
        known = self.words.__getitem__
        ids = [b"".join(map(known, text)) for text in pieces]
        ends = np.cumsum([0, *map(len, ids)]) // array("i").itemsize
        flat = np.frombuffer(b"".join(ids), dtype=np.intc)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int32()))

    def decode_batch(self, ids: pa.ListArray) -> pa.StringArray:
        """Tokens of each list joined by spaces, as the tokenizer file names no decoder."""
        tokens = self.tokens.take(ids.values)
        return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens), " ")


@lru_cache(maxsize=1)
def _encoder(content: str) -> WordEncoder:
    """One encoder per Python worker, kept with its known words across tasks."""
    return WordEncoder(content)


def encoded(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    text_col: str = "text",
    decode: bool = True,
    keep_text: bool = True,
) -> DataFrame:
    """``docs`` with column ``token_ids`` and, with ``decode``, the text ``decoded`` from them.

    Existing columns of these names are replaced.
    """
    spark = docs.sparkSession
    folder = os.environ.get("TOKENIZER_DIR", "")
    path = tokenizer_path or os.path.join(folder, TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        content = spark.sparkContext.broadcast(file.read())

    names = [c for c in docs.columns if c not in ("token_ids", "decoded")]
    added = [T.StructField("token_ids", T.ArrayType(T.IntegerType()))]
    if decode:
        added.append(T.StructField("decoded", T.StringType()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(content.value)
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH_TEXTS):
                batch = whole.slice(start, BATCH_TEXTS)
                ids = encoder.encode_batch(batch.column(len(names)).to_pylist())
                columns = [*batch.columns[: len(names)], ids]
                if decode:
                    columns.append(encoder.decode_batch(ids))
                yield pa.RecordBatch.from_arrays(columns, schema.names)

    kept = docs.select(*[F.col(f"`{c}`") for c in names if keep_text or c != text_col])
    names = kept.columns
    schema = T.StructType([*kept.schema.fields, *added])
    texts = docs.select(*[F.col(f"`{c}`") for c in names], F.col(text_col).alias("text to encode"))
    return texts.mapInArrow(encode, schema)


def run_encoding_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token count of every text of ``documents``, with digests of its ids and its decoded text."""
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return encoded(docs, keep_text=False).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
