"""A common interface to open-source tokenizers that returns each token's character span."""

import base64
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

Spans = tuple[np.ndarray, np.ndarray]

# Pre-tokenization pattern for GPT-2-style BPE vocabularies. Whitespace is consumed in chunks, which
# gives the same matches but keeps a very long run from overflowing the regex engine's stack.
BYTE_PAIR_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?:\s{5000})*\s{1,5000}(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file's contents, serialized with the tasks so executors don't need the file."""

    suffix: str
    content: bytes

    @classmethod
    def read(cls, path: str | Path) -> "Vocabulary":
        """Read ``.tiktoken`` BPE ranks, a Hugging Face ``.json`` or a SentencePiece ``.model``."""
        path = Path(path)
        if path.suffix not in _ENCODER_LOADERS:
            raise ValueError(
                f"{path} does not end in one of {', '.join(_ENCODER_LOADERS)}"
            )
        return cls(path.suffix, path.read_bytes())

    def span_encoder(self) -> Callable[[str], Spans]:
        """Return a function that maps a text to its token starts and exclusive ends, in code points.

        Special token strings are encoded as ordinary text. A token that contains only some of a
        character's bytes spans that whole character.
        """
        return _ENCODER_LOADERS[self.suffix](self.content)


def _load_tiktoken_encoder(content: bytes) -> Callable[[str], Spans]:
    entries = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=BYTE_PAIR_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_byte_lengths = np.zeros(max(ranks.values()) + 1, np.int64)
    token_byte_lengths[list(ranks.values())] = list(map(len, ranks))

    def encode(text: str) -> Spans:
        lengths = token_byte_lengths[
            encoding.encode_to_numpy(text, disallowed_special=())
        ]
        ends = lengths.cumsum()
        if text.isascii():
            return ends - lengths, ends
        cumulative_chars = (
            np.frombuffer(text.encode(), np.uint8) & 0xC0 != 0x80
        ).cumsum()
        return cumulative_chars[ends - lengths] - 1, cumulative_chars[ends - 1]

    return encode


def _load_json_encoder(content: bytes) -> Callable[[str], Spans]:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True

    def encode(text: str) -> Spans:
        offsets = tokenizer.encode(text, add_special_tokens=False).offsets
        return tuple(np.array(offsets, np.int64).reshape(-1, 2).T)

    return encode


def _load_sentencepiece_encoder(content: bytes) -> Callable[[str], Spans]:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(text: str) -> Spans:
        offsets = processor.encode_as_offset_mapping(text)["offsets"]
        starts, ends = np.array(offsets, np.int64).reshape(-1, 2).T
        # With byte fallback, all but the last of a character's tokens have an empty span.
        return starts, np.maximum(ends, starts + 1)

    return encode


_ENCODER_LOADERS = {
    ".tiktoken": _load_tiktoken_encoder,
    ".json": _load_json_encoder,
    ".model": _load_sentencepiece_encoder,
}
