"""Apply pretrained tokenizers once per distinct pre-token instead of once per occurrence.

A pre-token is a span of text, usually a word with its leading space, whose boundaries no token crosses. A text's token
ids are the concatenated ids of its pre-tokens, which repeat so often that deduplicating them saves most of the work.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from emberline.llm.blocks import (
    sizes_to_offsets,
    byte_lengths,
    from_bytes,
    slices,
    iter_text_blocks,
    to_bytes,
)
from emberline.llm.words import TokenizedTexts

# Token id columns are binary: packed little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Each block of DICTIONARY_BYTES shares a pre-token dictionary, and is split and expanded in chunks of _CHUNK_BYTES.
DICTIONARY_BYTES = 32 << 20
_CHUNK_BYTES = 1 << 20
_ENCODE_BATCH_BYTES = 64 << 10
_JOINED_BYTES = 2 << 10

_SPACE_MARKER = "▁"
# All whitespace code points are below U+3001. Older Unicode versions also include the Mongolian vowel separator.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001)))) + "\u180e"


@dataclass(frozen=True)
class TokenizerFile:
    """A Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file.

    The content is serialised with the tasks, so only the driver needs access to the file.
    """

    name: str
    content: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> "TokenizerFile":
        """Read a tokenizer file from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        return cls(name, Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes())

    def load(self) -> "JsonTokenizer | PieceTokenizer":
        return (
            SentencePieceTokenizer(self.content)
            if self.name.endswith(".model")
            else JsonTokenizer(self.content)
        )


def _build_suffix_table(characters: str) -> np.ndarray:
    """Build a lookup table, indexed by a text's last two bytes, of whether it may end in one of ``characters``."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


def _matches_suffix(
    table: np.ndarray, data: np.ndarray, end_offsets: np.ndarray
) -> np.ndarray:
    return table[
        data.take(end_offsets - 2, mode="clip"), data.take(end_offsets - 1, mode="clip")
    ]


def _split_texts(
    texts: pa.Array, find_split_points: Callable[[np.ndarray], np.ndarray]
) -> TokenizedTexts:
    """Split texts into non-empty parts at the byte offsets returned by ``find_split_points``."""
    parts, counts = [], []
    for chunk_slice in slices(byte_lengths(texts), _CHUNK_BYTES):
        data, text_offsets = to_bytes(texts[chunk_slice])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[find_split_points(data)] = True
        part_offsets = np.flatnonzero(is_boundary)
        parts.append(from_bytes(data, part_offsets, pa.string()))
        counts.append(np.diff(np.searchsorted(part_offsets, text_offsets)))
    encoded = pa.chunked_array(parts, pa.string()).dictionary_encode().chunks
    distinct = encoded[-1].dictionary if encoded else pa.array([], pa.string())
    codes = pa.chunked_array([chunk.indices for chunk in encoded], pa.int32())
    return TokenizedTexts(distinct, codes.to_numpy(), np.concatenate(counts))


def _encode_strings(
    strings: pa.Array, encode: Callable[[list[str]], list[list[int]]]
) -> pa.Array:
    """Encode each string as a blob of token ids, in small batches because tokenizer output uses a lot of memory."""
    blobs = [pa.array([], pa.binary())]
    for batch_slice in slices(byte_lengths(strings), _ENCODE_BATCH_BYTES):
        ids = encode(strings[batch_slice].to_numpy(zero_copy_only=False).tolist())
        flat_ids = np.fromiter(chain.from_iterable(ids), ID_TYPE)
        blobs.append(
            from_bytes(flat_ids, sizes_to_offsets(list(map(len, ids))), pa.binary())
        )
    return pa.concat_arrays(blobs)


class JsonTokenizer:
    """Hugging Face tokenizer wrapper. Treats each text as one pre-token unless the model is plain byte-level BPE."""

    def __init__(self, content: bytes):
        self._tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._blank_ending = _build_suffix_table(_WHITESPACE)
        vocabulary = self._tokenizer.get_vocab()
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        self.id_count = max(vocabulary.values()) + 1
        self._token_bytes = np.zeros(self.id_count, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._token_bytes[list(added_tokens)] = [
            len(token.content.encode()) for token in added_tokens.values()
        ]
        self._is_separable = self._is_byte_level(vocabulary) and all(
            map(self._stays_whole, added_tokens.values())
        )

    def _is_byte_level(self, vocabulary: dict[str, int]) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        model = self._tokenizer.model
        return (
            self._tokenizer.normalizer is None
            and isinstance(pre_tokenizer, tokenizers.pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and isinstance(model, tokenizers.models.BPE)
            and not (
                model.dropout
                or model.continuing_subword_prefix
                or model.end_of_word_suffix
            )
            and all(byte in vocabulary for byte in pre_tokenizer.alphabet())
        )

    def _stays_whole(self, token: tokenizers.AddedToken) -> bool:
        is_split = self._cuts(np.frombuffer(token.content.encode(), np.uint8)).any()
        return not (is_split or token.lstrip or token.rstrip or token.single_word)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        """Find offsets the byte-level regex never crosses: the start of whitespace, and punctuation after a letter."""
        whitespace = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
        punct = np.flatnonzero((data == ord(".")) | (data == ord(",")))
        prev_bytes = data.take(punct - 1, mode="clip")
        after_letter = (prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))
        return np.concatenate(
            [
                whitespace[~_matches_suffix(self._blank_ending, data, whitespace)],
                punct[after_letter],
            ]
        )

    def pre_tokens(self, texts: pa.Array) -> TokenizedTexts:
        return _split_texts(
            texts, self._cuts if self._is_separable else lambda data: np.zeros(0, int)
        )

    def _call(self, texts: list[str]) -> list[list[int]]:
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a blob of token ids.

        One tokenizer call per word is slow, so words that cannot merge with their neighbours are concatenated and
        encoded together. Token byte lengths are then used to split the ids back into words.
        """
        if not self._is_separable or not len(pre_tokens):
            return _encode_strings(pre_tokens, self._call)
        data, offsets = to_bytes(pre_tokens)
        can_concat = np.isin(data[offsets[:-1]], list(b" \n")) & ~_matches_suffix(
            self._blank_ending, data, offsets[1:]
        )
        data, offsets = to_bytes(pre_tokens.filter(can_concat))
        chunk_ends = [
            0,
            *(
                chunk_slice.stop
                for chunk_slice in slices(np.diff(offsets), _JOINED_BYTES)
            ),
        ]
        ids = to_bytes(
            _encode_strings(
                from_bytes(data, offsets[chunk_ends], pa.string()), self._call
            )
        )[0].view(ID_TYPE)
        batched = from_bytes(
            ids,
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets),
            pa.binary(),
        )
        unbatched = _encode_strings(pre_tokens.filter(~can_concat), self._call)
        indices = (
            np.where(
                can_concat, np.cumsum(can_concat), len(batched) + np.cumsum(~can_concat)
            )
            - 1
        )
        return pa.concat_arrays([batched, unbatched]).take(indices)


class SentencePieceTokenizer:
    """SentencePiece wrapper for space-prefixed words. Treats each text as one pre-token if any piece spans words."""

    def __init__(self, content: bytes):
        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._blank_ending = _build_suffix_table(" " + _SPACE_MARKER)
        self.id_count = self._processor.get_piece_size()
        pieces = self._processor.id_to_piece(list(range(self.id_count)))
        spans_words = any(
            _SPACE_MARKER in piece.lstrip(_SPACE_MARKER) for piece in pieces
        )
        self._is_separable = (
            not spans_words and self._processor.normalize("a") == _SPACE_MARKER + "a"
        )

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        spaces = np.flatnonzero((data == ord(" ")) & self._is_separable)
        return spaces[~_matches_suffix(self._blank_ending, data, spaces)]

    def pre_tokens(self, texts: pa.Array) -> TokenizedTexts:
        """Split texts into pre-tokens, adding the model's implicit prefix space so first words need no special case."""
        if self._is_separable:
            texts = pc.if_else(
                byte_lengths(texts) > 0,
                pc.binary_replace_slice(texts, 0, 0, " "),
                texts,
            )
        return _split_texts(texts, self._cuts)

    def encode(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode each pre-token as a blob of token ids. A dummy prefix word makes it tokenize as it would mid-text."""
        prefix = "a" if self._is_separable else ""
        num_prefix_ids = len(self._processor.encode(prefix))

        def encode_batch(texts: list[str]) -> list[list[int]]:
            return [
                ids[num_prefix_ids:]
                for ids in self._processor.encode(
                    [prefix + text for text in texts], num_threads=1
                )
            ]

        return _encode_strings(pre_tokens, encode_batch)


def encode_documents(
    batches: Iterator[pa.RecordBatch],
    tokenizer: JsonTokenizer | SentencePieceTokenizer,
    eos_id: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Tokenize (``id``, ``text``) rows into chunks of (document ids, flattened token ids, token count per document).

    Appends ``eos_id`` to each document; no other special token is added.
    """
    for block in iter_text_blocks(batches, DICTIONARY_BYTES):
        words = tokenizer.pre_tokens(block["text"])
        blobs = tokenizer.encode(words.distinct)
        word_offsets = sizes_to_offsets(words.counts)
        for chunk_slice in slices(byte_lengths(block["text"]), _CHUNK_BYTES):
            chunk_offsets = word_offsets[chunk_slice.start : chunk_slice.stop + 1]
            data, blob_offsets = to_bytes(
                blobs.take(words.codes[chunk_offsets[0] : chunk_offsets[-1]])
            )
            id_offsets = (
                blob_offsets[chunk_offsets - chunk_offsets[0]] // ID_TYPE.itemsize
            )
            yield block["id"][chunk_slice], np.insert(
                data.view(ID_TYPE), id_offsets[1:], eos_id
            ), np.diff(id_offsets) + 1
