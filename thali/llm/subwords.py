"""Whole-text subword encoding with the ``tokenizers`` library, word by word.

A byte-level BPE never merges across the boundary before a single space that
stands between two non-space characters. Texts are therefore split there, each
distinct word goes through the library once per Python worker, and a text's ids
are the joined ids of its words: the same ids as from the library in one call,
several times faster. Texts with runs of white space, unusual separators or the
strings of special tokens go through the library whole.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
import re
from collections.abc import Iterator

import numpy as np

# White space other than space and line feed, and characters on which regular
# expression engines disagree whether they are white space.
UNUSUAL_SPACE = re.compile(r"[\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200b\u2028\u2029\u202f\u205f\u3000\ufeff]")
# A token boundary whatever stands further left or right.
STABLE = re.compile(r"(?<=[^\s]) (?=[^\s])")

#: Words remembered by one Python worker.
REMEMBERED_WORDS = 600_000
#: Characters that are encoded at once, and the first overlap of two such chunks.
CHUNK_CHARS, OVERLAP_CHARS = 32_768, 256


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str, remembered: int = REMEMBERED_WORDS):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        spec = json.loads(self.library.to_str())
        before = spec.get("pre_tokenizer") or {}
        self.by_word = not spec.get("normalizer") and before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before.get("add_prefix_space")
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        n = self.library.get_vocab_size(with_added_tokens=True)
        names = [self.library.id_to_token(i) or "" for i in range(n)]
        self.starts = np.array([x.startswith("Ġ") for x in names])  # the byte-level alphabet's space
        self.n_bytes = np.array([len(x.encode()) if x in self.special else len(x) for x in names])
        self.remembered, self.words = remembered, {}

    def whole(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes() for e in self.library.encode_batch_fast(texts, add_special_tokens=False)]

    def plain(self, text: str) -> bool:
        """Whether the text may be split at every space."""
        return not (
            "  " in text or "\n " in text or " \n" in text or text[-1:] == " "
            or UNUSUAL_SPACE.search(text) or any(s in text for s in self.special)
        )

    def _learn(self, words: list[str], group: int = 2000) -> None:
        """Encode new words, many joined into one text; every word opens with the only space in it."""
        groups = [words[i : i + group] for i in range(0, len(words), group)]
        for part, joined in zip(groups, self.whole([" " + " ".join(g) for g in groups])):
            ids = np.frombuffer(joined, "<u4")
            at = np.flatnonzero(self.starts[ids])
            if len(at) != len(part):
                raise ValueError("the tokenizer merges across words")
            ends = [*(at[1:] * 4).tolist(), len(joined)]
            self.words.update((w, joined[a:b]) for w, a, b in zip(part, (at * 4).tolist(), ends))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of texts of moderate length; ``pieces`` takes texts of any length."""
        if not self.by_word:
            return self.whole(texts)
        split = [t.split(" ") if self.plain(t) else None for t in texts]
        heads = self.whole([t if s is None else s[0] for t, s in zip(texts, split)])
        tails = [s[1:] if s else [] for s in split]
        new = set().union(*tails).difference(self.words)
        if len(self.words) + len(new) > self.remembered:
            # The words learnt first are the most frequent ones, so the later half goes.
            self.words = dict(itertools.islice(self.words.items(), self.remembered // 2))
            new = set().union(*tails).difference(self.words)
        self._learn(list(new))
        known = self.words.__getitem__
        return [h + b"".join(map(known, t)) for h, t in zip(heads, tails)]

    def pieces(self, text: str, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> Iterator[bytes]:
        """The ids of one text, in parts, encoded in overlapping chunks.

        Two neighbouring chunks are spliced at a position in their overlap that
        both encodings have as a token boundary and that no text further left
        or right can move. Where the overlap holds none it is widened, if need
        be to the whole chunk, and after that the chunk grows.
        """
        start, ids = 0, None
        size = chunk
        while True:
            end = start + size
            if ids is None:
                ids = self.encode([text[start:end]])[0]
            if end >= len(text):
                yield ids
                return
            width = overlap
            while True:
                width = min(width, size)
                follows = end - width
                after = self.encode([text[follows : follows + chunk]])[0]
                cut = self._common(text, start, ids, follows, after, end)
                if cut or width == size:
                    break
                width *= 2
            if cut:
                left, right = cut
                yield ids[: 4 * left]
                # The next chunk starts at the splice; its remaining ids are already known.
                skipped = int(self.n_bytes[np.frombuffer(after[: 4 * right], "<u4")].sum())
                start = follows + len(text[follows : follows + chunk].encode()[:skipped].decode())
                ids, size = after[4 * right :], follows + chunk - start
            else:
                size, ids = size + chunk, None

    def _common(self, text: str, start: int, ids: bytes, follows: int, after: bytes, end: int) -> tuple[int, int] | None:
        """Tokens before the last stable common boundary, in both encodings."""
        a, b = (np.cumsum(self.n_bytes[np.frombuffer(x, "<u4")]) for x in (ids, after))
        head = len(text[start:follows].encode())
        for m in reversed(list(STABLE.finditer(text, follows + 1, end - 1))):
            right = len(text[follows : m.start()].encode())
            i, j = np.searchsorted(a, head + right), np.searchsorted(b, right)
            if i < len(a) and j < len(b) and a[i] == head + right and b[j] == right:
                return int(i) + 1, int(j) + 1
        return None

    def encode_all(self, texts: list[str], chunk: int = CHUNK_CHARS) -> list[bytes]:
        """Ids of texts of any length: short ones together, long ones by chunks."""
        short = iter(self.encode([t for t in texts if len(t) <= chunk]))
        return [next(short) if len(t) <= chunk else b"".join(self.pieces(t, chunk)) for t in texts]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker."""
    return Encoder(path)


def slices(values: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts in groups of bounded size."""
    group, size = [], 0
    for v in values:
        group.append(v)
        size += len(v)
        if size >= chars:
            yield group
            group, size = [], 0
    if group:
        yield group
