"""Cleaning texts line by line, and rejecting those that lose too much."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What separates words: ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Marks between the entries of menus and tables.
SEPARATORS = "|›»•·"
#: Phrases of page furniture in English, German, French and Spanish, in lower case.
BOILERPLATE = ("accept cookies", "all rights reserved", "click here", "cookie policy", "enable javascript", "follow us on",
               "lorem ipsum", "privacy policy", "sign up for", "skip to content", "subscribe to", "terms of use",
               "alle rechte vorbehalten", "cookies akzeptieren", "datenschutzerklärung", "hier klicken", "newsletter abonnieren", "zum inhalt springen",
               "tous droits réservés", "accepter les cookies", "politique de confidentialité", "cliquez ici", "abonnez-vous", "aller au contenu",
               "todos los derechos reservados", "aceptar cookies", "política de privacidad", "haga clic aquí", "suscríbete", "saltar al contenido")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _without(text: Column, characters: str) -> Column:
    return F.char_length(text) - F.char_length(F.translate(text, characters, ""))


def _repeated_words(words: Column) -> Column:
    """Words in three-word windows that the text has at least twice."""
    windows = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda word, k: F.xxhash64(word, F.get(words, k + 1), F.get(words, k + 2)))

    def positions(hashes):
        placed = F.sort_array(F.transform(hashes, lambda h, k: F.struct(h.alias("h"), k.alias("k"))))
        return _let(placed, lambda s: F.sort_array(F.transform(
            F.filter(s, lambda x, k: F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))
                     | F.coalesce(F.get(s, F.when(k > 0, k - 1))["h"] == x["h"], F.lit(False))),
            lambda x: x["k"])))

    def covered(at):
        # A window brings three words, less those that the next one brings too.
        gaps = F.transform(at, lambda x, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - x, F.lit(3))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    return _let(windows, lambda hashes: F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0)
                .otherwise(_let(positions(hashes), covered)))


def _bad_line(line: Column) -> Column:
    """Whether a line is page furniture, a table or noise and not prose."""
    length = F.char_length(line)
    noisy = _without(line, SYMBOLS + "{}~^\\=_") * 20 > length
    navigation = _without(line, SEPARATORS) >= 2
    shouted = (F.upper(line) == line) & (F.lower(line) != line) & (length > 20)
    unfinished = ~F.rtrim(line).rlike(r"""[.!?:;…。！？]["'”’»)\]]*$""") & (length < 30)
    lower = F.lower(line)
    furniture = length < 200
    phrases = F.lit(False)
    for phrase in BOILERPLATE:
        phrases = phrases | F.contains(lower, F.lit(phrase))
    return noisy | navigation | shouted | unfinished | (furniture & phrases)


def clean_lines(docs: DataFrame, least_words: int = 50, most_repeated: float = 0.5, most_lost: float = 0.3) -> DataFrame:
    """Remove bad lines from each ``text`` and judge what the text then lacks.

    A line fails on its punctuation (symbols among the words, no end of a
    sentence in a short line, capitals only), as navigation (entries between
    separators) or as boilerplate.  A text is kept unless it has fewer than
    `least_words` words, more than `most_repeated` of them lie in three-word
    windows found twice, or its bad lines hold more than `most_lost` of its
    characters.

    Returns the columns of `docs` with ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` (lines equal to an earlier one),
    ``n_repeat_words``, ``base_failed``, ``clean_text`` and ``kept``; they
    replace columns of the same names.  Null texts count as empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measures = _let(F.regexp_extract_all(text, F.lit(WORD), 0), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"), _repeated_words(words).cast("long").alias("n_repeat_words")))
    cleaned = _let(lines, lambda found: F.struct(
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.array_join(F.filter(found, lambda line: ~_bad_line(line)), "\n").alias("clean_text"),
        F.char_length(F.array_join(found, "\n")).alias("length")))
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "clean_text", "kept"]
    # The document's own columns travel in one, where their names meet no others.
    own = F.struct(*[c for c in docs.columns if c.lower() not in added])
    measured = docs.select(own.alias("document"), measures.alias("word_measures"), cleaned.alias("line_measures"),
                           (F.char_length(text) - _without(text, SPACES)).cast("long").alias("word_chars"), _without(text, SYMBOLS).cast("long").alias("n_symbols"))
    n_words, repeated = F.col("word_measures.n_words"), F.col("word_measures.n_repeat_words")
    failed = (n_words < least_words) | (repeated > most_repeated * n_words)
    lost = 1 - F.char_length("line_measures.clean_text") / F.greatest(F.col("line_measures.length"), F.lit(1))
    return measured.select(
        "document.*", n_words.alias("n_words"), "word_chars", "n_symbols",
        F.col("line_measures.n_dup_lines").alias("n_dup_lines"), repeated.alias("n_repeat_words"), failed.alias("base_failed"),
        F.col("line_measures.clean_text").alias("clean_text"), (~failed & (lost <= most_lost)).alias("kept"))
