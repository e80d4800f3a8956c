"""Quality rules that clean a document line by line before judging it."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedhouse.llm.steps import GAPS

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Marks that fill menus, tables and shouted or broken lines.
LINE_MARKS = r"[#*$%&<>|»›•·!]"
#: Share of a line's characters that may be such marks; a single one never counts against a line.
MAX_MARKS = 0.05
#: Phrases of notices and page furniture.
NOTICES = ("all rights reserved", "terms of use", "terms of service", "privacy policy", "cookie policy",
           "use of cookies", "enable javascript", "javascript is disabled", "lorem ipsum", "click here",
           "subscribe to our newsletter", "sign up for", "share this", "powered by", "copyright ©", "© copyright",
           "licensed under the")
#: A line longer than this is prose that mentions a notice, not a notice.
NOTICE_CHARS = 200
#: A line of this length without any sentence end is a list or a menu and no heading.
UNFINISHED_CHARS = 120
#: The ellipsis, and the characters with the Unicode property Sentence_Terminal, which Java's patterns lack.
SENTENCE_END = (r"[…"
                r"!.?\u0589\u061D-\u061F\u06D4\u0700-\u0702\u07F9\u0837\u0839\u083D\u083E\u0964\u0965\u104A\u104B\u1362"
                r"\u1367\u1368\u166E\u1735\u1736\u17D4\u17D5\u1803\u1809\u1944\u1945\u1AA8-\u1AAB\u1B4E\u1B4F\u1B5A\u1B5B"
                r"\u1B5E\u1B5F\u1B7D-\u1B7F\u1C3B\u1C3C\u1C7E\u1C7F\u2024\u203C\u203D\u2047-\u2049\u2CF9-\u2CFB\u2E2E\u2E3C"
                r"\u2E53\u2E54\u2E60\u2E61\u3002\uA4FF\uA60E\uA60F\uA6F3\uA6F7\uA876\uA877\uA8CE\uA8CF\uA92F\uA9C8\uA9C9"
                r"\uAA5D-\uAA5F\uAAF0\uAAF1\uABEB\uFE12\uFE15\uFE16\uFE52\uFE56\uFE57\uFF01\uFF0E\uFF1F\uFF61"
                r"\x{10A56}\x{10A57}\x{10F55}-\x{10F59}\x{10F86}-\x{10F89}\x{11047}\x{11048}\x{110BE}-\x{110C1}"
                r"\x{11141}-\x{11143}\x{111C5}\x{111C6}\x{111CD}\x{111DE}\x{111DF}\x{11238}\x{11239}\x{1123B}\x{1123C}"
                r"\x{112A9}\x{113D4}\x{113D5}\x{1144B}\x{1144C}\x{115C2}\x{115C3}\x{115C9}-\x{115D7}\x{11641}\x{11642}"
                r"\x{1173C}-\x{1173E}\x{11944}\x{11946}\x{11A42}\x{11A43}\x{11A9B}\x{11A9C}\x{11C41}\x{11C42}"
                r"\x{11EF7}\x{11EF8}\x{11F43}\x{11F44}\x{16A6E}\x{16A6F}\x{16AF5}\x{16B37}\x{16B38}\x{16B44}\x{16D6E}\x{16D6F}"
                r"\x{16E98}\x{1BC9F}\x{1DA88}"
                r"]")
#: Letters of scripts that end sentences with a space, or part clauses and sentences alike.
UNMARKED_LETTERS = r"[\p{IsThai}\p{IsLao}\p{IsTibetan}\p{IsTai_Le}\p{IsNew_Tai_Lue}\p{IsTai_Viet}]"
#: A line with this share of such letters is prose in that script, not a menu that names a language.
MIN_UNMARKED = 0.1
#: Share of the characters that a document may lose with its lines.
MAX_LOST = 0.5


def _line_fails(line: Column) -> Column:
    """Whether a line breaks a rule: navigation, punctuation or boilerplate."""
    length = F.length(line)
    marked = F.regexp_count(line, F.lit(LINE_MARKS)) > F.greatest(F.lit(1), MAX_MARKS * length)
    unfinished = ((length >= UNFINISHED_CHARS) & ~F.regexp_like(line, F.lit(SENTENCE_END))
                  & (F.regexp_count(line, F.lit(UNMARKED_LETTERS)) < MIN_UNMARKED * length))
    notice = (length <= NOTICE_CHARS) & F.regexp_like(F.lower(line), F.lit("|".join(NOTICES)))
    return marked | unfinished | notice


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """Work a value out once and use it in an expression.

    Within a lambda, a column that the optimizer replaces by its definition
    would be worked out again for every element.
    """
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that are there twice or more."""
    def windows(w: Column) -> Column:
        # Once sorted, equal windows stand side by side.
        return F.sort_array(F.transform(
            F.slice(w, 1, F.greatest(F.size(w) - 2, F.lit(0))),
            lambda x, i: F.struct(F.xxhash64(x, F.get(w, i + 1), F.get(w, i + 2)).alias("h"), i.alias("i"))))

    def repeated(s: Column) -> Column:
        like = lambda x, k: F.coalesce(x["h"] == F.get(s, k)["h"], F.lit(False))
        return F.sort_array(F.transform(F.filter(s, lambda x, k: like(x, k + 1) | like(x, k - 1)), lambda x: x["i"]))

    # Each repeated window adds the words up to the next one, three at most.
    return F.aggregate(
        _named(_named(words, windows), repeated), F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda s, i: F.struct((s["n"] + F.least(F.lit(3), i - s["last"])).alias("n"), i.alias("last")))["n"]


def clean_lines(documents: DataFrame) -> DataFrame:
    """Measure every document, drop its failing lines and judge what is left.

    Added columns: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short, or mostly
    repeated three-word windows), ``clean_text`` (the lines that pass),
    ``lost_chars`` and ``kept``.  A document is kept if the base rules hold
    and its failing lines have at most ``MAX_LOST`` of its characters.  A null
    text counts as empty and is not kept.  Everything is computed within the
    row: nothing is shuffled.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, GAPS), lambda w: w != "")
    split = documents.withColumns({"_words": words, "_lines": F.split(text, "\n")})
    worded = F.filter("_lines", lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    measured = split.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(f"[{SYMBOLS}]")).cast("long"),
        "n_dup_lines": _named(worded, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": _repeated_words(F.col("_words")).cast("long"),
        "clean_text": F.array_join(F.filter("_lines", lambda x: ~_line_fails(x)), "\n"),
    })
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    lost = (F.length(text) - F.length("clean_text")).cast("long")
    return (measured.withColumns({"base_failed": failed, "lost_chars": lost})
            .withColumn("kept", ~F.col("base_failed") & (F.col("lost_chars") <= MAX_LOST * F.length(text)))
            .drop("_words", "_lines"))
