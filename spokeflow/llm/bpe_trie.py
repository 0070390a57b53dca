"""Byte-level BPE for a chunk of texts, using a depth-first traversal of a trie of its distinct words.

The encoding of a prefix is the encoding of a shorter prefix plus one *last token*: the only token
ending there that BPE would keep intact next to the preceding token. Each trie node therefore derives
its encoding from its ancestors in about one step, and shared prefixes are encoded only once.
"""

import json
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spokeflow.llm.arrays import from_list_array, to_list_array
from spokeflow.llm.texts import Texts

OTHER, LETTER, NUMBER, SPACE = range(4)
PAIR_CACHE_SIZE = 300_000

# Contraction suffixes that the byte-level pre-tokenizer keeps attached to their apostrophe.
_CONTRACTION_PATTERN = re.compile("'(?:s|t|re|ve|m|ll|d)")
# Bytes that map to themselves in a vocabulary file. The rest map to U+0100 and up, in order.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class Vocabulary(NamedTuple):
    """A tokenizer's tokens, merge rules, special tokens and character classes."""

    tokens: list[bytes]
    merges: list[tuple[int, int, int]]
    specials: dict[str, int]
    classes: np.ndarray

    @classmethod
    def parse(cls, tokenizer_json: str) -> "Vocabulary":
        """Parse the JSON of a plain byte-level BPE tokenizer; raise ``ValueError`` for other kinds."""
        config = json.loads(tokenizer_json)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model["type"], pre_tokenizer.get("type"), config["normalizer"])
            != ("BPE", "ByteLevel", None)
            or (pre_tokenizer["add_prefix_space"], pre_tokenizer.get("use_regex", True))
            != (False, True)
            or any(map(model.get, unsupported_options))
            or any(
                t["lstrip"] or t["rstrip"] or t["single_word"]
                for t in config["added_tokens"]
            )
        ):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE]
        unicode_to_byte = dict(enumerate(non_printable, 256))
        ids = model["vocab"]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        regular_tokens = ids.keys() - special_tokens
        id_to_token = {
            ids[token]: token.translate(unicode_to_byte).encode("latin-1")
            for token in regular_tokens
        }
        id_to_token |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        merge_pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        return cls(
            [
                id_to_token.get(token_id, b"")
                for token_id in range(max(id_to_token) + 1)
            ],
            [(ids[left], ids[right], ids[left + right]) for left, right in merge_pairs],
            special_tokens,
            _character_classes(),
        )


class Encoder:
    """Encodes texts as token IDs. Caches are bounded by the vocabulary and ``PAIR_CACHE_SIZE``."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens, merges, special_tokens, self.classes = vocabulary
        self.specials = {
            token.encode(): token_id for token, token_id in special_tokens.items()
        }
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self.ids = {
            token: token_id
            for token_id, token in enumerate(self.tokens)
            if token not in self.specials
        }
        self.beginnings = {
            token[:end] for token in self.ids for end in range(len(token) + 1)
        }
        self.ranks = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }
        self.origins = [
            (-1, token_id, token_id) for token_id in range(len(self.tokens))
        ]
        for rank, (left, right, token_id) in enumerate(merges):
            self.origins[token_id] = (rank, left, right)
        self.states = {b"": (b"", (), {})}
        self.may_follow = lru_cache(PAIR_CACHE_SIZE)(self._may_follow)

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token IDs of each text."""
        starts = self._word_starts(texts)
        words = (
            Texts(texts.data, np.append(starts, len(texts.data)))
            .to_arrow()
            .view(pa.binary())
        )
        words = words.dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        encodings = self._walk(
            words.dictionary.take(order).to_numpy(zero_copy_only=False)
        )
        ids, offsets = from_list_array(
            encodings.take(np.argsort(order[::-1])[words.indices.to_numpy()])
        )
        return to_list_array(ids, offsets[np.searchsorted(starts, texts.offsets)])

    def _walk(self, words: np.ndarray) -> pa.ListArray:
        """Traverse the trie of sorted distinct words depth-first; return token IDs, last word first.

        ``path`` holds the nodes from the root down. Each node is a tuple of its last token, the
        ancestor where that token starts, and the automaton state listing the tokens that end at the node.
        """
        may_follow = self.may_follow
        special_tokens = self.specials
        root = (None, None, self.states[b""])
        path = [root]
        prev_word = b""
        reversed_ids = []
        end_offsets = [0]
        for word in words:
            depth = 0
            for word_byte, prev_word_byte in zip(word, prev_word):
                if word_byte != prev_word_byte:
                    break
                depth += 1
            del path[depth + 1 :]
            state = path[depth][2]
            for byte in word[depth:]:
                state = state[2].get(byte) or self._advance(state, byte)
                for token_id, neg_length in state[1]:
                    ancestor = path[neg_length]
                    if (
                        ancestor is root
                        or neg_length == -1
                        or may_follow(ancestor[0], token_id)
                    ):
                        break
                path.append((token_id, ancestor, state))
            node = (special_tokens[word], root) if word in special_tokens else path[-1]
            prev_word = word
            while node is not root:
                reversed_ids.append(node[0])
                node = node[1]
            end_offsets.append(len(reversed_ids))
        return to_list_array(
            np.array(reversed_ids[::-1], np.int32),
            len(reversed_ids) - np.array(end_offsets[::-1]),
        )

    def _advance(self, state: tuple, byte: int) -> tuple:
        """Add a transition to the lazily built Aho-Corasick token automaton and return the next state.

        A state is a tuple of the longest input suffix that is a token prefix, the tokens ending
        there with their negated lengths (longest first), and the transitions cached so far.
        """
        prefix = state[0] + bytes([byte])
        while prefix not in self.beginnings:
            prefix = prefix[1:]
        if prefix not in self.states:
            suffixes = (prefix[start:] for start in range(len(prefix)))
            matches = tuple(
                (self.ids[suffix], -len(suffix))
                for suffix in suffixes
                if suffix in self.ids
            )
            self.states[prefix] = (prefix, matches, {})
        state[2][byte] = self.states[prefix]
        return self.states[prefix]

    def _may_follow(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the concatenated bytes of two tokens as those same two tokens.

        Their merges are undone in reverse order. The pair is incompatible if the two subtokens at the
        boundary ever have a merge with higher priority than the one just undone. Ties in rank go to
        the leftmost merge.
        """
        rank_limit = no_merge_rank = len(self.ranks)
        while self.ranks.get((left, right), no_merge_rank) >= rank_limit:
            left_rank, _, left_suffix = self.origins[left]
            right_rank, right_prefix, _ = self.origins[right]
            if left_rank > right_rank:
                left, rank_limit = left_suffix, left_rank
            elif right_rank >= 0:
                right, rank_limit = right_prefix, right_rank + 1
            else:
                return True
        return False

    def _word_starts(self, texts: Texts) -> np.ndarray:
        """Return the byte offsets at which the byte-level pre-tokenizer starts a word.

        A word is a run of letters, numbers, whitespace or other characters. The last whitespace
        character before another word becomes its own word, or prefixes that word if it is a space.
        A contraction is a word if its apostrophe would start one. Special tokens act as text boundaries.
        """
        text = texts.data.decode()
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        byte_offsets = np.flatnonzero(
            np.frombuffer(texts.data, np.uint8) & 0xC0 != 0x80
        )
        boundaries = np.searchsorted(byte_offsets, texts.offsets)
        special_spans = [
            match.span()
            for start, end in zip(boundaries[:-1].tolist(), boundaries[1:].tolist())
            for match in self.special.finditer(text, start, end)
        ]
        boundaries = np.union1d(boundaries, np.array(special_spans, np.int64))

        classes = self.classes[code_points]
        is_word_start = np.ones(len(code_points) + 1, bool)
        is_word_start[1:-1] = classes[1:] != classes[:-1]
        is_word_start[boundaries] = False
        last_spaces = np.flatnonzero((classes == SPACE) & is_word_start[1:])
        is_word_start[last_spaces] = True
        is_word_start[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        is_word_start[boundaries] = True
        for match in _CONTRACTION_PATTERN.finditer(text):
            start, end = match.span()
            if (
                is_word_start[start]
                and end <= boundaries[boundaries.searchsorted(start, "right")]
            ):
                is_word_start[start + 1], is_word_start[end] = False, True
        for start, end in special_spans:
            is_word_start[start + 1 : end] = False
        return byte_offsets[is_word_start[:-1]]


class Decoder:
    """Decodes token IDs back to text."""

    def __init__(self, vocabulary: Vocabulary):
        self.tokens = pa.array([*vocabulary.tokens, b""], pa.binary())

    def decode(self, column: pa.Array) -> pa.Array:
        """Decode each list of IDs, skipping unknown IDs and replacing invalid UTF-8 with U+FFFD."""
        ids, offsets = from_list_array(column)
        empty_token_id = len(self.tokens) - 1
        lookup_ids = np.where(
            (ids >= 0) & (ids < empty_token_id), ids, empty_token_id
        ).astype(np.int32, copy=False)
        token_bytes = Texts.of(self.tokens.take(lookup_ids))
        return (
            Texts(token_bytes.data, token_bytes.offsets[offsets]).repaired().to_arrow()
        )


def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using the tokenizers library's Unicode tables."""
    from tokenizers import Regex, pre_tokenizers

    # Surrogates and code points from U+40000 up contain no letters, numbers or whitespace.
    code_points = np.r_[:0xD800, 0xE000:0x40000]
    all_chars = code_points.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.full(0x110000, OTHER, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (start, end) in splitter.pre_tokenize_str(all_chars):
            classes[code_points[start:end]] = char_class
    return classes
