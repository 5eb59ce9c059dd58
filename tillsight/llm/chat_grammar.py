"""Chat template renderer and parser.

    turn := <<SYS>> text <</SYS>>  |  [INST] text [/INST]  |  <s> text </s>  |  [ROLE] name [TEXT] text [/TEXT]

The third form is for the assistant and the fourth is for custom roles. In a text or name, ``&#60;``,
``&#91;`` and ``&#38;`` encode ``<``, ``[`` and ``&``. An escaped marker no longer contains the literal
marker string, so neither the parser nor a tokenizer can mistake it for a real one.
"""

import re
from typing import NamedTuple

ASSISTANT = "assistant"

_ROLE_MARKERS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("<s>", "</s>"),
}
_CUSTOM_ROLE_MARKERS = ("[ROLE]", "[TEXT]", "[/TEXT]")
MARKERS = (
    *(marker for pair in _ROLE_MARKERS.values() for marker in pair),
    *_CUSTOM_ROLE_MARKERS,
)

_ROLES_BY_MARKERS = {pair: role for role, pair in _ROLE_MARKERS.items()}
_MARKER_PATTERN = re.compile("|".join(map(re.escape, MARKERS)))
_ESCAPE_PATTERN = re.compile("&#(38|60|91);")

# Escaping levels, tried in order: nothing, markers only, then markers and literal escape sequences.
_CONFLICT_PATTERNS = (
    re.compile("(?!)"),
    _MARKER_PATTERN,
    re.compile(f"{_MARKER_PATTERN.pattern}|{_ESCAPE_PATTERN.pattern}"),
)


class Turn(NamedTuple):
    role: str
    text: str


class RenderedTurn(NamedTuple):
    """A rendered turn with the start and end code point offsets of its escaped text."""

    content: str
    text_start: int
    text_end: int


class MalformedChatError(ValueError):
    """Raised when text does not conform to the chat grammar."""


def unescape(text: str) -> str:
    return _ESCAPE_PATTERN.sub(lambda match: chr(int(match[1])), text)


def parse(content: str) -> list[Turn]:
    """Parse rendered text into turns. Parsing is unambiguous because every unescaped marker is a delimiter."""
    markers = _MARKER_PATTERN.findall(content)
    segments = _MARKER_PATTERN.split(content)
    turns, pos = [], 0
    while pos < len(markers) and not segments[pos]:
        if role := _ROLES_BY_MARKERS.get(tuple(markers[pos : pos + 2])):
            turns.append(Turn(role, unescape(segments[pos + 1])))
            pos += 2
        elif tuple(markers[pos : pos + 3]) == _CUSTOM_ROLE_MARKERS:
            turns.append(Turn(unescape(segments[pos + 1]), unescape(segments[pos + 2])))
            pos += 3
        else:
            raise MalformedChatError(
                f"Marker {pos}, {markers[pos]}, does not begin a well-formed turn"
            )
    if segments[pos]:
        raise MalformedChatError(f"Text outside any turn before marker {pos}")
    return turns


def render(turn: Turn) -> RenderedTurn:
    """Render a turn with the minimum escaping needed for a lossless round trip."""
    for conflict_pattern in _CONFLICT_PATTERNS:
        rendered = _render(turn, conflict_pattern)
        if _round_trips(rendered.content, turn):
            return rendered
    raise MalformedChatError("No escaping makes this turn read back unchanged")


def _render(turn: Turn, conflict_pattern: re.Pattern) -> RenderedTurn:
    name, text = (
        conflict_pattern.sub(
            lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", field
        )
        for field in turn
    )
    opening, closing = _ROLE_MARKERS.get(turn.role) or (
        _CUSTOM_ROLE_MARKERS[0] + name + _CUSTOM_ROLE_MARKERS[1],
        _CUSTOM_ROLE_MARKERS[2],
    )
    return RenderedTurn(
        opening + text + closing, len(opening), len(opening) + len(text)
    )


def _round_trips(content: str, turn: Turn) -> bool:
    try:
        return parse(content) == [turn]
    except MalformedChatError:
        return False
