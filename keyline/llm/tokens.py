"""Token ids of whole texts, with a memo of words in every Python worker.

The tokenizer drops white space and never joins across it, so the ids of a text are those of its words in turn.
Each distinct word is encoded once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from keyline.llm.common import kept_by_worker

#: Words that a worker remembers; beyond it, those used once or twice go, and all but the most used half of this number.
MEMO = 800_000
#: White space to Python, but not to the tokenizer: texts with these are encoded as a whole.
ODD = "\x1c\x1d\x1e\x1f"
MARK = "\x01"


def lowered(text: str) -> str:
    """Lower case where that cannot change the ids, so that fewer words are distinct: no special tokens, only Latin-1."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return text
    return text if "<|" in text else text.lower()


class Places(dict):
    """Numbers words in the order they come: a lookup gives a new word the next number."""

    def __missing__(self, word: str) -> int:
        self[word] = place = len(self)
        return place


class WordMemo:
    """Ids of words, kept in flat arrays; ``encode`` gives the ids of new words one after the other, and how many each has."""

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.at = Places()
        self.flat = np.zeros(1 << 20, np.uint32)
        self.start = np.zeros(1 << 17, np.int64)
        self.size = np.zeros(1 << 17, np.int32)
        self.used = np.zeros(1 << 17, np.int64)
        self.filled = 0

    def places(self, words: list[str]) -> np.ndarray:
        """Where the ids of the words are, after one lookup each; those of new words are encoded."""
        known = len(self.at)
        at = np.fromiter(map(self.at.__getitem__, words), np.int64, len(words))
        if new := list(islice(reversed(self.at), len(self.at) - known))[::-1]:
            try:
                self.add(new, known)
            except BaseException:  # a worker may outlive a failed task
                for word in new:
                    del self.at[word]
                raise
        return at

    def add(self, words: list[str], n: int) -> None:
        """Keep the ids of words, of which the first has place ``n``."""
        ids, sizes = self.encode(words)
        total = int(sizes.sum())
        while n + len(words) > len(self.start):
            self.start, self.size, self.used = (np.concatenate([x, np.zeros_like(x)]) for x in (self.start, self.size, self.used))
        while self.filled + total > len(self.flat):
            self.flat = np.concatenate([self.flat, np.zeros_like(self.flat)])
        self.flat[self.filled:self.filled + total] = ids
        self.start[n:n + len(words)] = self.filled + np.cumsum(sizes) - sizes
        self.size[n:n + len(words)] = sizes
        self.filled += total

    def gather(self, at: np.ndarray) -> np.ndarray:
        """The ids of the words at these places, one after the other."""
        sizes = self.size[at]
        ends = np.cumsum(sizes, dtype=np.int64)
        return self.flat[np.repeat(self.start[at] - ends + sizes, sizes) + np.arange(int(ends[-1]) if len(ends) else 0)]

    def shrink(self) -> None:
        """Forget words that were used less than three times, and enough others to leave half of the room free."""
        words = np.array(list(self.at), object)
        often = np.argsort(-self.used[:len(words)], kind="stable")[:MEMO // 2]
        keep = np.sort(often[self.used[often] >= 3])
        flat, sizes, used = self.gather(keep), self.size[keep], self.used[keep]
        self.at = Places(zip(words[keep], range(len(keep))))
        self.flat[:len(flat)], self.filled = flat, len(flat)
        self.used[:] = 0
        self.start[:len(keep)], self.size[:len(keep)], self.used[:len(keep)] = np.cumsum(sizes) - sizes, sizes, used

    def texts(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after the other, and how many each text has; null is empty."""
        if len(self.at) > MEMO:
            self.shrink()
        parts = [[] if not t else [t] if any(c in t for c in ODD) else lowered(t).split() for t in texts]
        words = [w for part in parts for w in part]
        at = self.places(words)
        self.used += np.bincount(at, minlength=len(self.used))
        total = np.concatenate([[0], np.cumsum(self.size[at], dtype=np.int64)])
        first = np.concatenate([[0], np.cumsum([len(p) for p in parts], dtype=np.int64)])
        return self.gather(at), np.diff(total[first])


def flat(ids: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Lists of ids as one array, and their sizes."""
    sizes = np.fromiter(map(len, ids), np.int32, len(ids))
    return np.fromiter((i for own in ids for i in own), np.uint32, int(sizes.sum())), sizes


def in_lines(tokenizer, words: list[str], run: int = 1000) -> tuple[np.ndarray, np.ndarray]:
    """Encode words with the tokenizers library, many to a call: a control character of one token stands between them."""
    lines = [f" {MARK} ".join(words[k:k + run]) + f" {MARK}" for k in range(0, len(words), run)]
    ids = np.concatenate([np.array(e.ids, np.uint32) for e in tokenizer.encode_batch_fast(lines, add_special_tokens=False)])
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    ends = np.flatnonzero(ids == mark[0])
    if len(mark) > 1 or len(ends) != len(words):  # a word holds the character itself
        return flat([e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)])
    return ids[ids != mark[0]], np.diff(ends, prepend=-1).astype(np.int32) - 1


def library_memo(path: str) -> WordMemo:
    """The worker's memo for a tokenizer file, filled by the tokenizers library."""
    held = kept_by_worker("library_memos")
    if path not in held:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        held[path] = WordMemo(lambda words: in_lines(tokenizer, words))
    return held[path]


def binaries(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value per row: its ids as little-endian unsigned 32-bit numbers."""
    ends = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]).astype(np.int32) * np.int32(4)
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(ids, "<u4"))])


def with_end(ids: np.ndarray, sizes: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(ids, np.cumsum(sizes), end), sizes + 1
