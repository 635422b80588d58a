"""Text analysis as Column expressions (JVM-side, inside whole-stage codegen).

The index-side analysis chain is: fold accents and ligatures, lower-case,
split at every character that is neither a letter nor a digit, drop empty
pieces, then drop stop and elision words.  Query text goes through the same
chain so both sides compare token for token.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that fold to more than one letter (sharp s and ligatures).
MULTI_CHAR_FOLDS = {
    "ß": "ss", "ẞ": "SS",
    "Æ": "AE", "æ": "ae",
    "Œ": "OE", "œ": "oe",
    "ﬀ": "ff", "ﬁ": "fi", "ﬂ": "fl", "ﬃ": "ffi", "ﬄ": "ffl", "ﬅ": "st", "ﬆ": "st",
}

# Latin letters whose diacritic (a stroke) has no Unicode decomposition.
STROKE_FOLDS = {
    "Ø": "O", "ø": "o", "Đ": "D", "đ": "d", "Ł": "L", "ł": "l",
    "Ħ": "H", "ħ": "h", "Ŧ": "T", "ŧ": "t", "Ƀ": "B", "ƀ": "b",
}

# Blocks that hold precomposed Latin letters with diacritics.
_LATIN_BLOCKS = [(0x00C0, 0x024F), (0x1E00, 0x1EFF)]


def _single_char_folds() -> dict[str, str]:
    """Map each precomposed Latin letter to its base letter, derived from Unicode data."""
    folds = {}
    for lo, hi in _LATIN_BLOCKS:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            decomposed = unicodedata.normalize("NFD", ch)
            base = decomposed[0]
            if len(decomposed) > 1 and base.isascii() and base.isalpha():
                folds[ch] = base
    folds.update(STROKE_FOLDS)
    return folds


SINGLE_CHAR_FOLDS = _single_char_folds()
_FOLD_FROM = "".join(SINGLE_CHAR_FOLDS)
_FOLD_TO = "".join(SINGLE_CHAR_FOLDS[c] for c in _FOLD_FROM)

# Separator of the tokenizer: anything that is neither a letter nor a digit.
TOKEN_SPLIT = r"[^\p{L}\p{N}]+"


# Where words begin and end.
WORD_EDGE = r"(?<=[\p{L}\p{N}])(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])"


def fold_letters(col: Column) -> Column:
    """Replace accented Latin letters by their base letter; every character keeps its place."""
    return F.translate(col, _FOLD_FROM, _FOLD_TO)


def fold_accents(col: Column) -> Column:
    """Replace accented Latin letters by their base letter, keeping case; expand ligatures."""
    out = fold_letters(col)
    for src, dst in MULTI_CHAR_FOLDS.items():
        out = F.replace(out, F.lit(src), F.lit(dst))
    return out


def raw_tokens(col: Column) -> Column:
    """Fold, lower-case and split; empty pieces dropped; NULL text gives an empty list."""
    pieces = F.split(F.lower(fold_accents(col)), TOKEN_SPLIT)
    return F.coalesce(F.filter(pieces, lambda t: t != ""), F.array().cast("array<string>"))


def drop_words(tokens: Column, words: list[str]) -> Column:
    """Remove every token contained in ``words`` (duplicates of kept tokens stay)."""
    if not words:
        return tokens
    stop = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(tokens, lambda t: ~F.array_contains(stop, t))


def normalise_query(col: Column) -> Column:
    """Rule-matching form of a query: trailing '*' dropped, white space collapsed, trimmed, lower-cased."""
    no_star = F.regexp_replace(col, r"\*+$", "")
    return F.lower(F.trim(F.regexp_replace(no_star, r"\s+", " ")))


def normalise_space_lower(col: Column) -> Column:
    """White space collapsed, trimmed and lower-cased (keyword side of rule matching)."""
    return F.lower(F.trim(F.regexp_replace(col, r"\s+", " ")))


# Query-syntax metacharacters that must be escaped to be searched literally.
QUERY_METACHARACTERS = r'&|+-!(){}[]^"~*?:'


def escape_query(col: Column) -> Column:
    """Backslash every metacharacter that is not already escaped."""
    cls = "".join("\\" + c for c in QUERY_METACHARACTERS)
    return F.regexp_replace(col, r"(?<!\\)([" + cls + "])", r"\\$1")


def quote(col: Column) -> Column:
    return F.concat(F.lit('"'), col, F.lit('"'))


def latin1_only(col: Column) -> Column:
    """Drop every character above U+00FF (astral characters included)."""
    return F.regexp_replace(col, r"[^\x{0000}-\x{00FF}]", "")


def alpha_sort_key(col: Column) -> Column:
    """Sort key: lower-cased, trimmed, everything outside a-z removed."""
    return F.regexp_replace(F.trim(F.lower(col)), "[^a-z]", "")


# HTML character references decoded by the attachment extractor.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "),
                 ("&amp;", "&")]


def html_title(html: Column) -> Column:
    """Trimmed text of the first <title> element, NULL when there is none."""
    found = F.regexp_extract(html, r"(?is)<title[^>]*>(.*?)</title\s*>", 1)
    has = html.rlike(r"(?is)<title[^>]*>.*?</title\s*>")
    return F.when(has, F.trim(found))


def html_text(html: Column) -> Column:
    """Visible text: script/style/comments vanish, tags to spaces, entities decoded, spaces collapsed."""
    out = F.regexp_replace(html, r"(?is)<!--.*?-->", "")
    out = F.regexp_replace(out, r"(?is)<script\b[^>]*>.*?</script\s*>", "")
    out = F.regexp_replace(out, r"(?is)<style\b[^>]*>.*?</style\s*>", "")
    out = F.regexp_replace(out, r"(?s)<[^>]*>", " ")
    for ent, ch in HTML_ENTITIES:
        out = F.replace(out, F.lit(ent), F.lit(ch))
    return F.trim(F.regexp_replace(out, r"\s+", " "))


def join_nonempty(*cols: Column) -> Column:
    """Join parts with single spaces, skipping NULL and '' parts."""
    parts = F.array(*cols)
    return F.array_join(F.filter(parts, lambda p: p.isNotNull() & (p != "")), " ")
