"""A tag-delimited chat template whose output can be parsed back losslessly."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

_TAG_START_PATTERN = re.compile(r"<(?=/?(?:turn|role)>)")
_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)
_TURN_PATTERN = re.compile(r"<turn><role>(.*?)</role>(.*?)</turn>\n", re.DOTALL)


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


# Any function that renders a conversation as a single string.
Template = Callable[[Sequence[Turn]], str]


def tagged_template(turns: Sequence[Turn]) -> str:
    """Render each turn as ``<turn><role>user</role>text</turn>`` plus a newline, escaping the role and text."""
    return "".join(
        f"<turn><role>{escape(role)}</role>{escape(text)}</turn>\n"
        for role, text in turns
    )


def parse_tagged(rendered_text: str) -> list[Turn]:
    """Parse the output of ``tagged_template`` back into turns."""
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(rendered_text)
    ]


def escape(text: str) -> str:
    """Double existing backslashes and escape template tags by inserting a backslash after the ``<``."""
    return _TAG_START_PATTERN.sub(r"<\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPE_PATTERN.sub(r"\1", text)
