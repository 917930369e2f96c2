"""A chat template that round-trips losslessly, and its tokenizer."""

from __future__ import annotations

import base64
import re

import tiktoken

Turn = tuple[str, str]

# Opening and closing turn delimiters for the standard roles. Any other role is written [ROLE]role[TEXT]text[/TEXT].
ROLE_DELIMITERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
ROLE = "[ROLE]"
TEXT = "[TEXT]"
TEXT_END = "[/TEXT]"
SPECIAL_TOKENS = (
    *(token for delimiters in ROLE_DELIMITERS.values() for token in delimiters),
    ROLE,
    TEXT,
    TEXT_END,
)

# Pre-tokenization pattern that byte-level BPE applies before merging bytes.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SPECIAL_TOKEN_PATTERN = re.compile(f"({'|'.join(map(re.escape, SPECIAL_TOKENS))})")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_ROLE_BY_OPENING_TOKEN = {
    opening: role for role, (opening, _) in ROLE_DELIMITERS.items()
}
_CHUNK_SIZE = 1 << 15


def escape(text: str) -> str:
    """Double every backslash, and escape each special token by inserting a backslash after its first character."""
    return _SPECIAL_TOKEN_PATTERN.sub(
        lambda match: f"{match[0][0]}\\{match[0][1:]}", text.replace("\\", "\\\\")
    )


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(r"\1", text)


def parse(formatted: str) -> list[Turn]:
    """Parse a formatted conversation into (role, text) turns."""
    parts = _SPECIAL_TOKEN_PATTERN.split(formatted)
    turns = []
    role = ""
    for token, text in zip(parts[1::2], parts[2::2]):
        if token == ROLE:
            role = unescape(text)
        elif token == TEXT or token in _ROLE_BY_OPENING_TOKEN:
            turns.append((_ROLE_BY_OPENING_TOKEN.get(token, role), unescape(text)))
    return turns


class ChatTokenizer:
    """A byte-level BPE tokenizer built from the contents of a rank file, with an extra id for each special token."""

    def __init__(self, rank_file_text: str) -> None:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(str.split, rank_file_text.splitlines())
        }
        self.controls = {
            token: len(ranks) + index for index, token in enumerate(SPECIAL_TOKENS)
        }
        self.bpe = tiktoken.Encoding(
            "chat",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=self.controls,
        )

    def _plain(self, text: str) -> list[int]:
        """Escape and encode text in chunks, split before a space if possible; tiktoken fails on very long runs."""
        text, ids, start = escape(text), [], 0
        while start < len(text):
            end = start + _CHUNK_SIZE
            if end < len(text) and (last_space := text.rfind(" ", start + 1, end)) > 0:
                end = last_space
            ids += self.bpe.encode_ordinary(text[start:end])
            start = end
        return ids

    def encode(self, role: str, text: str) -> tuple[list[int], list[int], list[int]]:
        """Return the token ids of a turn's opening delimiter, text and closing delimiter."""
        opening, closing = ROLE_DELIMITERS.get(role, (TEXT, TEXT_END))
        role_ids = (
            [] if role in ROLE_DELIMITERS else [self.controls[ROLE], *self._plain(role)]
        )
        return (
            [*role_ids, self.controls[opening]],
            self._plain(text),
            [self.controls[closing]],
        )

    def decode(self, ids: list[int]) -> str:
        return self.bpe.decode(ids, errors="strict")
