"""Byte-pair encoding of distinct words along a trie, and decoding.

In a correct encoding every pair of neighbouring tokens stays apart when encoded alone, and every
beginning of a word has exactly one last token for which that holds.  So the state of a trie
node is one token.  A depth-first walk over the sorted words computes it once for each shared beginning; a word's tokens are read
back from its last one.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from tokenizers import Tokenizer

from keyline.llm.common import in_small_batches, kept_by_worker, slices
from keyline.llm.tokens import WordMemo, flat

#: Printable Latin characters, which normalization leaves alone but for their case.
PLAIN = regex.compile(r"[\x21-\x7e¡-¬®-ſ]+")


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte: printable ones for themselves, the others from 256 on."""
    shown = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


def read_spec(path: str) -> dict:
    """A tokenizer file's content."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def token_names(path: str) -> list[str]:
    """The name of each token id of a tokenizer file."""
    spec = read_spec(path)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = [""] * (1 + max(ids.values()))
    for name, k in ids.items():
        names[k] = name
    return names


class TrieEncoder:
    """Encodes words with a tokenizer file's vocabulary and merges."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        spec = read_spec(path)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = token_names(path)
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.rank: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for k, (a, b) in enumerate(m if isinstance(m, list) else m.split(" ") for m in model["merges"]):
            pair = self.vocab[a], self.vocab[b]
            self.rank[pair] = k
            self.made[self.vocab[a + b]] = (k, *pair)
        self.longest = max(len(t.removesuffix(self.end)) for t in self.vocab)
        self.apart: dict[int, bool] = {}

    def stays_apart(self, a: int, b: int) -> bool:
        """Whether no merge crosses the border between two tokens: undoes their merges from the latest to the earliest."""
        if (out := self.apart.get(a << 32 | b)) is None:
            x, y, until, out = a, b, len(self.rank), True
            while out:
                if self.rank.get((x, y), until) < until:
                    out = False
                    break
                made_x, made_y = self.made.get(x), self.made.get(y)
                if made_y and (not made_x or made_y[0] >= made_x[0]):
                    until, y = made_y[0] + 1, made_y[1]  # of equal merges the left one comes first
                elif made_x:
                    until, x = made_x[0], made_x[2]
                else:
                    break
            self.apart[a << 32 | b] = out
        return out

    def last_token(self, word: str, states: list[int], n: int, suffix: str = "") -> int:
        """The last token of ``word[:n]``, given those of all shorter beginnings."""
        for k in range(1, min(n, self.longest) + 1):
            token = self.vocab.get(word[n - k:n] + suffix)
            if token is not None and (k == n or self.stays_apart(states[n - k], token)):
                return token
        raise ValueError(f"no token ends {word[:n]!r}")

    def walk(self, words: Iterable[str]) -> dict[str, list[int]]:
        """The tokens of distinct words, depth first: sorted words visit the trie's nodes in that order."""
        found, states, before = {}, [-1], ""
        for word in sorted(words):
            shared = len(commonprefix((before, word)))
            del states[shared + 1:]
            for n in range(shared + 1, len(word)):
                states.append(self.last_token(word, states, n))
            token, ids, n = self.last_token(word, states, len(word), self.end), [], len(word)
            size = len(self.names[token]) - len(self.end)
            while True:
                ids.append(token)
                n -= size
                if not n:
                    break
                token = states[n]
                size = len(self.names[token])
            found[word] = ids[::-1]
            before = word[:len(states) - 1]
        return found

    def pieces(self, word: str) -> list[str | int]:
        """The units that merges never leave, spelled in byte letters; special tokens as ids."""
        if "<|" in word:
            for name, k in self.special.items():
                if name in word:
                    left, right = word.split(name, 1)
                    return [*self.pieces(left), k, *self.pieces(right)]
        if PLAIN.fullmatch(word):
            found = self.pattern.findall("".join(map(str.lower, word)))
            return [p if p.isascii() else "".join(map(self.letters.__getitem__, p.encode())) for p in found]
        if not word:
            return []
        normal = self.library.normalizer.normalize_str(word)
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]

    def encode(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.  Only the memo of ``worker_encoder`` keeps them."""
        pieces = [self.pieces(w) for w in words]
        if len(self.apart) > 500_000:
            self.apart.clear()
        found = self.walk({p for own in pieces for p in own if isinstance(p, str)})
        return [[i for p in own for i in ([p] if isinstance(p, int) else found[p])] for own in pieces]


def worker_encoder(path: str) -> tuple[TrieEncoder, WordMemo]:
    held = kept_by_worker("trie_encoders")
    if path not in held:
        encoder = TrieEncoder(path)
        held[path] = encoder, WordMemo(lambda words: flat(encoder.encode(words)))
    return held[path]


def encode(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: its id and ``ids``, the token ids of the whole text.  Null and blank texts have none.

    Rows that repeat an id each get a row.  Other columns are not read.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = worker_encoder(tokenizer)[1]
        for batch in slices(batches, "text"):
            ids, sizes = memo.texts(batch.column("text").to_pylist())
            ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(ids.view(np.int32)))], names=["id", "ids"])
    rows = in_small_batches(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")))
    return rows.mapInArrow(run, "id long, ids array<int>").withColumnRenamed("id", id_col)


def row_runs(batches: Iterable[pa.RecordBatch], column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose lists hold about ``most`` items together, one row at least."""
    for batch in batches:
        if batch.num_rows:
            block = np.cumsum(batch.column(column).value_lengths().fill_null(0).to_numpy(zero_copy_only=False)) // most
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]))


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``decoded``: the tokens of ``ids`` joined by spaces, as for a tokenizer file without a decoder.

    Null ids decode to an empty text.  Rows that repeat an id each get a text.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = kept_by_worker("token_names")
        if tokenizer not in held:
            held[tokenizer] = np.array(token_names(tokenizer), object)
        names = held[tokenizer]
        for part in row_runs(batches, "ids", 200_000):
            column = part.column("ids").fill_null([]) if part.column("ids").null_count else part.column("ids")
            words = names[column.flatten().to_numpy(zero_copy_only=False)]
            ends = np.concatenate([[0], np.cumsum(column.value_lengths().to_numpy())])
            texts = [" ".join(words[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=[*part.schema.names, "decoded"])
    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("decoded", StringType())]))
