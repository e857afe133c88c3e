"""Reversible escaping that prevents text from being interpreted as the surrounding markup."""

from __future__ import annotations

import re
from collections.abc import Sequence


def escape(text: str, control_strings: Sequence[str]) -> str:
    """Encode each backslash and the first character of each control string as ``\\x<hex>;``.

    The result contains no control strings, so even a tokenizer that is unaware of the escaping cannot match one.
    """
    patterns = (
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in ("\\", *control_strings)
        if control
    )
    return re.sub("|".join(patterns), lambda match: f"\\x{ord(match[0]):x};", text)


def unescape(text: str) -> str:
    return re.sub(r"\\x([0-9a-f]+);", lambda match: chr(int(match[1], 16)), text)


def can_escape(control: str) -> bool:
    """Return whether ``control`` is safe to escape, meaning escape sequences can never reintroduce it."""
    return (
        bool(control) and control[0] not in "x0123456789abcdef;" and "\\" not in control
    )
