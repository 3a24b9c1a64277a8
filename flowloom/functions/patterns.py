"""Translate Perl-style byte patterns into equivalent Java regular expressions for Spark."""

from __future__ import annotations

import re

_ESCAPE = r"\\Q.*?(?:\\E|\Z)|\\0[0-7]{0,2}|\\x[0-9A-Fa-f]{1,2}|\\[xpP]\{\w+\}|\\."
_POSIX_CLASS = r"\[:[a-z]+:\]"
_CHAR_CLASS = rf"\[\^?\]?(?:{_ESCAPE}|{_POSIX_CLASS}|[^\]\\])*\]"
_QUANTIFIER_BOUNDS = r"\d+(?:,\d*)?\}"
_TOKENS = re.compile(
    rf"{_ESCAPE}|{_CHAR_CLASS}|\(\?P?<[A-Za-z_]\w*>|\(\?P=\w+\)|\{{(?!{_QUANTIFIER_BOUNDS})",
    re.DOTALL,
)
_REPEATED_ATOMS = re.compile(
    rf"({_ESCAPE}|{_CHAR_CLASS}|.)((?:[*+?]|\{{{_QUANTIFIER_BOUNDS})*)", re.DOTALL
)
_CLASS_TOKENS = re.compile(rf"{_ESCAPE}|{_POSIX_CLASS}|[\[\]&]", re.DOTALL)

_OUTSIDE_CLASS_REPLACEMENTS = {
    r"\b": r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))",
    r"\B": r"(?:(?<=\w)(?=\w)|(?<!\w)(?!\w))",
    "{": r"\{",
}
_INSIDE_CLASS_REPLACEMENTS = {
    r"\b": r"\x08",
    "[": r"\[",
    "]": r"\]",
    "&": r"\&",
    "[:word:]": r"\w",
    "[:ascii:]": r"\p{ASCII}",
    "[:xdigit:]": r"\p{XDigit}",
}


def to_java_regex(pattern: str) -> str:
    """Rewrite regex constructs that Java would reject or silently interpret differently.

    This covers POSIX classes, ``[`` and ``&`` in a character class, short numeric escapes, a literal ``{``,
    group names, and ``\\b`` next to non-ASCII bytes. Line feed is the only line terminator for ``.``, ``^`` and ``$``.
    """
    return "(?d)" + _TOKENS.sub(_translate_token, pattern)


def _translate_token(match: re.Match[str]) -> str:
    token = match[0]
    if token.startswith("["):
        return f"[{_CLASS_TOKENS.sub(_translate_class_token, token[1:-1])}]"
    if token.startswith("("):
        group_name = "n" + re.split("[<=]", token)[1][:-1].encode().hex()
        return rf"\k<{group_name}>" if token.endswith(")") else f"(?<{group_name}>"
    return _OUTSIDE_CLASS_REPLACEMENTS.get(token) or _normalize_escape(token)


def _translate_class_token(match: re.Match[str]) -> str:
    token = match[0]
    if token in _INSIDE_CLASS_REPLACEMENTS:
        return _INSIDE_CLASS_REPLACEMENTS[token]
    return (
        rf"\p{{{token[2:-2].capitalize()}}}"
        if token.startswith("[:")
        else _normalize_escape(token)
    )


def _normalize_escape(token: str) -> str:
    if token.startswith(r"\0"):
        return rf"\x{int(token[1:], 8):02x}"
    return rf"\x0{token[2]}" if token.startswith(r"\x") and len(token) == 3 else token


def extract_required_literal(pattern: str) -> str:
    """Return the longest literal that every match must contain, lowercased, or an empty string if none is guaranteed.

    Prefiltering on this substring is much cheaper than evaluating the regex and eliminates most payloads.
    """
    if re.search(r"\(\?[A-Za-z]*[xuU]|\\[ckNpPQu1-9]", pattern):
        return ""
    literals, depth = [""], 0
    for atom, quantifier in _REPEATED_ATOMS.findall(pattern):
        depth += (atom == "(") - (atom == ")")
        if depth == 0 and atom == "|":
            return ""
        if (
            depth == 0
            and not quantifier
            and re.fullmatch(r"[\w :/=;,@-]", atom, re.ASCII)
        ):
            literals[-1] += atom
        else:
            literals.append("")
    return max(literals, key=len).lower()


def to_sql_literal(text: str | None) -> str:
    """Encode a string as a SQL hex literal to avoid escaping. The optimizer constant-folds it back to a string."""
    return "string(NULL)" if text is None else f"string(X'{text.encode().hex()}')"
