"""Column expressions for words, terms, markup and n-grams.

Everything here returns a ``Column`` built from Spark's own functions, so it
runs inside whole-stage code generation (or as an array lambda where the
work is per element), never as a Python UDF.

Definitions used throughout the library:

* A *token* is a maximal run of Unicode letters, marks and numbers
  (general categories L, M and N). ``\\w`` is not used: it would cut
  ``Größe`` apart at the combining marks of decomposed spellings.
* A token's *position* is its 0-based ordinal in the text.
* A *term* is a token lowercased by the Unicode default full mapping
  (Spark's ``lower``): ``İ`` becomes ``i`` plus a combining dot, a final
  capital sigma becomes ``ς``. Nothing is trimmed, stemmed or normalised, so
  NFC and NFD spellings stay different terms.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token: a maximal run of letters, marks and numbers.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Alternating token and separator pieces; their lengths add up to the text's.
PIECE_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\p{L}\p{M}\p{N}]+"

# Markup cleaning rules, each replacing every match. Java regex syntax; ``$1``
# refers to the first group. Possessive repeats (``*+``) keep Java's engine from
# recursing once per character on long texts.
COMMENT_RULE = (r"(?s)<!--.*?-->", "")
SELF_CLOSING_REF_RULE = (r"(?i)<ref(?:\s[^<>]*)?/>", "")
REF_RULE = (r"(?is)<ref(?:\s[^<>]*)?>.*?</ref>", "")
# Brackets nest, so these rules match only what holds no other bracket of their
# kind, and are applied once for each level of nesting.
TEMPLATE_RULE = (r"\{\{(?:[^{}]++|\{(?![{|])|\}(?!\}))*+\}\}", "")
TABLE_RULE = (r"\{\|(?:[^{|]++|\{(?![{|])|\|(?!\}))*+\|\}", "")
LINK_RULE = (r"\[\[(?:[^\[\]|]*\|)?([^\[\]]*)\]\]", "$1")
EXTERNAL_LINK_RULE = (r"\[https?://[^ \[\]]+ ?([^\[\]]*)\](?!\])", "$1")
OPENING_BRACKETS, BRACKETS = ("{{", "{|", "[["), r"\{\{|\{\||\[\[|\}\}|\|\}|\]\]"
BOLD_ITALIC_RULE = (r"'{2,5}", "")
HEADING_RULE = (r"(?m)^={2,6} *(.*?) *={2,6} *$", "$1")
LIST_RULE = (r"(?m)^[*#:;]+ *", "")
LINE_BREAK_RULE = (r"(?i)<br */?>", " ")
TAG_RULE = (r"</?[A-Za-z][^<>]*>", "")
# Character entities left in wikitext after XML decoding, resolved in this
# order so that ``&amp;lt;`` ends as the literal text ``&lt;``.
ENTITIES = (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&"))
SPACE_RULE = (r"[ \t]+", " ")
BLANK_LINE_RULE = (r"[ ]?\n[ \n]*", "\n")
TRIM_RULE = (r"^[ \n]+|[ \n]+$", "")

# Namespaces of links that are dropped whole (files and categories), in
# English and German.
DROPPED_LINK_PREFIXES = ("File", "Image", "Category", "Datei", "Bild", "Kategorie")


def _dropped_link_rule(prefixes) -> tuple[str, str]:
    return (r"(?i)\[\[(?:" + "|".join(prefixes) + r"):[^\[\]]*\]\]", "")


def _nesting(text: Column) -> Column:
    """A bound on how deep the closed brackets of a text are nested: the most
    that are open at once, and no more than there are closing ones."""
    start = F.struct(*[F.lit(0).alias(name) for name in ("now", "most", "closing")])

    def step(state: Column, bracket: Column) -> Column:
        opens = bracket.isin(*OPENING_BRACKETS)
        now = F.greatest(state["now"] + F.when(opens, 1).otherwise(-1), F.lit(0))
        return F.struct(now.alias("now"), F.greatest(state["most"], now).alias("most"),
                        (state["closing"] + F.when(opens, 0).otherwise(1)).alias("closing"))

    found = F.aggregate(F.regexp_extract_all(text, F.lit(BRACKETS), 0), start, step)
    return F.least(found["most"], found["closing"])


def _replaced(text: Column, rules) -> Column:
    for pattern, replacement in rules:
        text = F.regexp_replace(text, pattern, replacement)
    return text


def clean_markup(raw: Column | str, dropped_link_prefixes=DROPPED_LINK_PREFIXES) -> Column:
    """Turn raw wikitext into the stored plain text.

    Comments, references, templates, tables, file and category links (all
    nested as deep as the text has them) and bold/italic quotes are removed;
    link labels and headings stay as plain text; tags are dropped and the
    common entities resolved; runs of spaces and blank lines collapse.
    Unbalanced markup is left as it is. Null stays null.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    c = _replaced(c, [COMMENT_RULE, SELF_CLOSING_REF_RULE, REF_RULE])
    nested = [TEMPLATE_RULE, TABLE_RULE, EXTERNAL_LINK_RULE, _dropped_link_rule(dropped_link_prefixes), LINK_RULE]
    # From the innermost brackets outwards, one level at a time, until a level
    # changes nothing. The array of one text lets both fields use it.
    levels = _nesting(c)

    def next_level(state: Column, _: Column) -> Column:
        after = F.transform(F.array(_replaced(state["text"], nested)),
                            lambda text: F.struct(text.alias("text"), (text == state["text"]).alias("done")))
        return F.when(state["done"], state).otherwise(F.get(after, F.lit(0)))

    start = F.struct(c.alias("text"), c.isNull().alias("done"))
    c = F.aggregate(F.when(levels > 0, F.sequence(F.lit(1), levels)).otherwise(F.array().cast("array<int>")), start, next_level)["text"]
    c = _replaced(c, [EXTERNAL_LINK_RULE, BOLD_ITALIC_RULE, HEADING_RULE, LIST_RULE, LINE_BREAK_RULE, TAG_RULE])
    for entity, char in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return _replaced(c, (SPACE_RULE, BLANK_LINE_RULE, TRIM_RULE))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokens(text: Column | str) -> Column:
    """Array of the tokens of ``text`` in order; ``[]`` for null text."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0),
                      F.array().cast("array<string>"))


def term(token: Column | str) -> Column:
    """The term of one token (or of a typed word): Unicode lowercase."""
    return F.lower(_col(token))


def terms(text: Column | str) -> Column:
    """Array of the terms of ``text`` in position order; ``[]`` for null."""
    return F.transform(tokens(text), lambda t: F.lower(t))


def pieces(text: Column | str) -> Column:
    """Text cut into alternating token and separator pieces."""
    return F.coalesce(F.regexp_extract_all(_col(text), F.lit(PIECE_PATTERN), 0),
                      F.array().cast("array<string>"))


def is_token_piece(piece: Column) -> Column:
    return piece.rlike("^" + TOKEN_PATTERN)


def ngram_strings(term_array: Column | str, n: Column | int) -> Column:
    """Every run of ``n`` consecutive terms joined by one space, by start.

    ``[]`` when the array holds fewer than ``n`` terms (``sequence(0, -1)``
    would count down, hence the guard).
    """
    t = _col(term_array)
    n_col = F.lit(n) if isinstance(n, int) else n
    return F.when(
        F.size(t) >= n_col,
        F.transform(F.sequence(F.lit(1), F.size(t) - n_col + 1),
                    lambda i: F.array_join(F.slice(t, i, n_col), " ")),
    ).otherwise(F.array().cast("array<string>"))


def ngram_hashes(term_array: Column | str, n: Column | int) -> Column:
    """Lower-case hex MD5 of each n-gram (UTF-8 bytes), by start position."""
    return F.transform(ngram_strings(term_array, n), lambda g: F.md5(g))


def json_string(c: Column | str) -> Column:
    """A string as a JSON string literal (quotes, backslash and control
    characters escaped; other characters kept as UTF-8)."""
    js = F.to_json(F.array(_col(c)))
    return F.substring(js, 2, F.length(js) - 2)
