"""Token ids of whole texts, looked up word by word.

Byte-pair encoding works inside the pieces that a tokenizer's split pattern
makes, and no piece of the supported tokenizers continues across the start of a
run of white space. A text may therefore be cut before each such run, and the
ids of its parts joined: the result is that of encoding the text at once. Parts
repeat a lot, so most are found in a table and only new ones are encoded; plain words
then go to the tokenizer's model directly, which is several times as fast.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# What the split patterns call white space (Unicode's White_Space property), as code points.
SPACE = "".join(map(chr, (*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
PARTS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
# Split patterns also part letters and digits from these marks after them.
MARKS = "!\"#$%&()*+,-./:;=?@[\\]^_`{}~"
# Letters that never combine with others: most words consist of them, after a space or not.
LETTERS = [chr(c) for c in (*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)) if chr(c).isalpha()]
PLAIN_WORD = re.compile(f" ?[{''.join(LETTERS)}]+")
# A single line break between a text and a plain word.
LINE_BREAK = f"(?<=\\S)(?=\n[{''.join(LETTERS)}])|(?<=\\S\n)(?=[{''.join(LETTERS)}])"

AT_ONCE = 8 << 20  # bytes of text whose words are looked up together

_encoders: dict[str, "WordEncoder"] = {}


def load(path: str) -> str:
    """The definition of a tokenizer, to be sent to the tasks (a few MB)."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def encoder(definition: str, capacity: int = 700_000) -> "WordEncoder":
    """The encoder of this Python worker for ``definition``, kept between tasks."""
    name = hashlib.sha256(definition.encode()).hexdigest()
    if name not in _encoders:
        _encoders[name] = WordEncoder(definition, capacity)
    return _encoders[name]


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids, without special tokens.

    ``capacity`` bounds each table of known parts. When half of it is new, the older half
    goes, except for parts that were asked for since.
    """

    def __init__(self, definition: str, capacity: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model
        # How normaliser and splitter write a letter, and a space before one, for the model.
        letter = self._written("a")
        self.writing = str.maketrans({c: self._written(c) for c in LETTERS} | {" ": self._written(" a").removesuffix(letter)})
        # Characters that the normaliser leaves as one letter, of those that are frequent.
        self.letters = frozenset()
        self.letters = frozenset(c for c in LETTERS if self._single(c))
        # Marks of added tokens such as <|end|> stay with the text before them, so the tokenizer sees those whole.
        added = "".join(t.content for t in self.tokenizer.get_added_tokens_decoder().values())
        cuts = [f"(?<=[^\\W_])(?=[{re.escape(''.join(m for m in MARKS if m not in added))}])"]
        if self._plain("x\nx") == self._plain("x") + self._plain("\n") + self._plain("x"):
            cuts.append(LINE_BREAK)
        self.cuts = re.compile("|".join(cuts))
        self.capacity = capacity
        self.parts: dict[str, bytes] = {}
        # Parts that begin with a space, under the text after it.
        self.spaced: dict[str, bytes] = {}
        self.older_parts: dict[str, bytes] = {}
        self.older_spaced: dict[str, bytes] = {}

    def _plain(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _written(self, text: str) -> str:
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        return "".join(part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text))

    def _cut(self, part: str) -> list[str]:
        """``part`` cut before each mark that follows a letter or digit, and around single line breaks.

        Not after characters that the normaliser writes as a letter and a combining
        sign: the splitter joins that sign to the mark.
        """
        if part.isascii():
            return self.cuts.split(part)
        before = ((m.start(), part[m.start() - 1]) for m in self.cuts.finditer(part))
        cuts = [at for at, c in before if not c.isalnum() or self._single(c)]
        return [part[a:b] for a, b in zip([0, *cuts], [*cuts, len(part)], strict=True)]

    def _single(self, letter: str) -> bool:
        if self.tokenizer.normalizer is None or letter in self.letters:
            return True
        written = self.tokenizer.normalizer.normalize_str(letter)
        return len(written) == 1 and written.isalnum()

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, null counting as empty; different words of neighbouring texts are looked up once."""
        texts = texts.fill_null("")
        taken = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // AT_ONCE
        cuts = [0, *(np.flatnonzero(np.diff(taken)) + 1).tolist(), len(texts)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield from self._encode_together(texts.slice(start, end - start))

    def _encode_together(self, texts: pa.Array) -> Iterator[bytes]:
        words = pc.split_pattern(texts, " ")
        first, coded = words.offsets.to_numpy(), words.flatten().dictionary_encode()
        different, word = coded.dictionary.to_numpy(zero_copy_only=False).tolist(), coded.indices.to_numpy()
        # Parts that end in white space share its run with the next one; such texts are encoded alone.
        shared = np.array([not w or w[-1] in SPACE for w in different])
        alone = np.logical_or.reduceat(shared[word], first[:-1])
        ids = self._after_space([w or "x" for w in different])
        sizes = np.array([len(i) // 4 for i in ids])
        place = np.cumsum(sizes) - sizes
        counts = sizes[word]
        # A text's first word has no space before it.
        counts[first[:-1]] = 0
        ends = np.cumsum(counts)
        source = np.repeat(place[word] - ends + counts, counts) + np.arange(ends[-1])
        joined = np.frombuffer(b"".join(ids), "<u4")[source].tobytes()
        bounds = (4 * np.concatenate([[0], ends])[first]).tolist()
        for i, (begin, apart) in enumerate(zip(word[first[:-1]].tolist(), alone.tolist(), strict=True)):
            if apart:
                yield self.encode(texts[i].as_py())
            else:
                yield self._encode_parts(different[begin]) + joined[bounds[i] : bounds[i + 1]]

    def encode(self, text: str) -> bytes:
        first, *rest = text.split(" ")
        if not first or any(not w or w[-1] in SPACE for w in (first, *rest)):
            return self._encode_parts(text)
        return self._encode_parts(first) + b"".join(self._after_space(rest))

    def _after_space(self, words: list[str]) -> list[bytes]:
        """The ids of each word with a space before it."""
        spaced, older = self.spaced, self.older_spaced
        found = list(map(spaced.get, words))
        for i in [i for i, ids in enumerate(found) if ids is None]:
            word = words[i]
            ids = older.get(word)
            if ids is None:
                found[i] = self._ids(" " + word)
            else:
                found[i] = spaced[word] = ids
        return found

    def _encode_parts(self, text: str) -> bytes:
        return b"".join([self._ids(p) for p in PARTS.findall(text)])

    def _ids(self, part: str) -> bytes:
        if part[0] == " ":
            table, older, name = self.spaced, self.older_spaced, part[1:]
        else:
            table, older, name = self.parts, self.older_parts, part
        ids = table.get(name)
        if ids is None:
            ids = older.get(name)
            if ids is None:
                if name.isalpha() and PLAIN_WORD.fullmatch(part):
                    ids = array("I", [t.id for t in self.model.tokenize(part.translate(self.writing))]).tobytes()
                elif len(pieces := self._cut(part)) > 1:
                    ids = b"".join(map(self._ids, pieces))
                    # Two words around a line break hardly ever meet again.
                    if "\n" in part:
                        return ids
                else:
                    ids = self._plain(part)
            if len(table) >= self.capacity // 2:
                older.clear()
                older.update(table)
                table.clear()
            table[name] = ids
        return ids
