"""Find and redact personal data with built-in expressions only.

Four kinds have strict formats and checks: e-mail and IP addresses, payment cards and
international phone numbers. They are always reported. Beyond them, loose generators
propose overlapping candidates: anything that looks like an address, a number in groups
or a credential. A candidate counts as personal when the words before it name it ("token =",
"call") or when it is a near miss: a mistyped card, a phone number without a country code,
a shortened address. Boosted trees learn the format of these and of strict findings against
that of all other candidates and of ordinary words, and so find the same kind of data where
no word names it.

Positions count code points from 0; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm import boosted_trees

_OPEN, _CLOSE, _OTHER = "\u0001", "\u0002", "\u0003"
_LOCAL = r"[A-Za-z0-9._%+-]"
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Kind, a character or pattern that every match contains, and the pattern. The lookbehinds and possessive
#: quantifiers change no match; they keep long runs from being tried at every position.
STRICT = [
    ("email", "@", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)++"),
    ("ip", ".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    ("card", "[0-9][ -]?[0-9]", r"[0-9](?:[ -]?[0-9])++"),
    ("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]"),
]
LOOSE = [
    ("address", "@", r"(?<!\S)[^\s@]++@[^\s@]++"),
    ("number", "[0-9][ ().-]{0,2}[0-9]", r"(?<![0-9A-Za-z])[+(]?[0-9](?:[ ().-]{0,2}[0-9]){6,}+"),
    ("credential", "[0-9]", r"(?<![0-9A-Za-z])(?=[A-Za-z_/+-]{0,40}[0-9])[A-Za-z0-9_/+-]{16,}+"),
]
_LINK = r"""[\s"'*_-]{0,4}(?:is|no\.?|number|[:=#]|:=|=>)?[\s"'(]{0,3}$"""
#: By kind of candidate: the end of the text before one that is named, and the whole of a near miss.
SIGNS = {
    "address": (rf"(?i)\b(?:e-?mail|contact|write to){_LINK}", r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+\W*$"),
    "number": (rf"(?i)\b(?:phone|tel|telephone|fax|mobile|call|card|visa|mastercard){_LINK}",
               r"^(?:[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}|(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4})$"),
    "credential": (rf"(?i)(?:token|secret|passw(?:or)?d|pwd|api[ _-]?key|access[ _-]?key|private[ _-]?key|bearer|credentials?){_LINK}", None),
}
CONTEXT = 32
#: Long arrays are worked on in pieces of this many elements, so that no step copies or searches them whole.
CHUNK = 256
ORDINARY_WORDS = 10
FEATURES = ["length", "digits", "letters", "capitals", "at_signs", "dots", "separators", "plus", "digit_runs"]


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often it is used."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def _chunks(items: Column) -> Column:
    """An array as an array of arrays of up to ``CHUNK`` elements."""
    count = F.ceil(F.size(items) / CHUNK).cast("int")
    return F.transform(F.slice(F.sequence(F.lit(0), count), F.lit(1), count), lambda i: F.slice(items, i * CHUNK + 1, F.lit(CHUNK)))


def _count(value: Column, characters: str) -> Column:
    return F.length(value) - F.length(F.translate(value, characters, ""))


def _luhn(value: Column) -> Column:
    digits = F.reverse(F.translate(value, " -", ""))
    doubled = F.array(*(F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)))

    def add(total: Column, i: Column) -> Column:
        digit = digits.substr(i, F.lit(1)).cast("int")
        return total + F.when(i % 2 == 0, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    digits = _count(value, "0123456789")
    if kind == "card":
        return F.when(digits.between(16, 19), _luhn(value)).otherwise(F.lit(False))
    return digits.between(8, 15) if kind == "phone" else F.lit(True)


def _matches(text: Column, kind: str, needs: str, pattern: str) -> Column:
    """Leftmost matches that don't overlap: ``kind, start, end, value, before`` (up to 32 characters before)."""
    none = F.array().cast("array<struct<kind:string,start:int,end:int,value:string,before:string>>")

    def add(done: Column, part: Column) -> Column:
        value = F.substring_index(part, _CLOSE, 1)
        own = F.struct(F.lit(kind).alias("kind"), done["at"].alias("start"), (done["at"] + F.length(value)).alias("end"),
                       value.alias("value"), done["last"].alias("before"))
        last = F.right(F.concat(done["last"], F.translate(part, _CLOSE, "")), F.lit(CONTEXT))
        return F.struct((done["at"] + F.length(part) - 1).alias("at"), last.alias("last"),
                        F.concat(done["found"], F.array(own)).alias("found"))

    def add_chunk(done: Column, parts: Column) -> Column:
        chunk = F.aggregate(parts, F.struct(done["at"].alias("at"), done["last"].alias("last"), none.alias("found")), add)
        return _let(chunk, lambda c: F.struct(c["at"].alias("at"), c["last"].alias("last"),
                                              F.concat(done["found"], F.array(c["found"])).alias("found")))

    def found(marked: Column) -> Column:
        before = F.get(marked, F.lit(0))
        start = F.struct(F.length(before).alias("at"), F.right(before, F.lit(CONTEXT)).alias("last"), F.array(none).alias("found"))
        parts = F.slice(marked, F.lit(2), F.size(marked))
        return F.flatten(F.aggregate(_let(parts, _chunks), start, add_chunk, lambda done: done["found"]))

    present = text.contains(needs) if len(needs) == 1 else text.rlike(needs)
    marked = F.split(F.regexp_replace(text, pattern, f"{_OPEN}$0{_CLOSE}"), _OPEN, -1)
    return F.when(present, _let(marked, found)).otherwise(none)


def _features(c: Column) -> list:
    value = c["value"]
    return [lambda: F.length(value), lambda: _count(value, "0123456789"),
            lambda: F.length(F.regexp_replace(value, "[^A-Za-z]", "")), lambda: F.length(F.regexp_replace(value, "[^A-Z]", "")),
            lambda: _count(value, "@"), lambda: _count(value, "."), lambda: _count(value, " ()-"), lambda: _count(value, "+"),
            lambda: F.length(F.regexp_replace(value, "[0-9]+", "0")) - F.length(F.regexp_replace(value, "[0-9]", ""))]


def _signed(c: Column) -> Column:
    """Whether a candidate is named by the text before it or is a near miss."""
    found = F.lit(False)
    for kind, (named, near) in SIGNS.items():
        sign = c["before"].rlike(named)
        found = found | ((c["kind"] == kind) & (sign | c["value"].rlike(near) if near else sign))
    return found


def _overlaps(c: Column, s: Column) -> Column:
    return (s["start"] < c["end"]) & (c["start"] < s["end"])


def _ranges(spans: Column) -> Column:
    """Spans in order of their starts, as chunks with the range that each covers."""
    return F.transform(_chunks(spans), lambda s: F.struct(
        F.get(s, F.lit(0))["start"].alias("start"), F.element_at(s, -1)["end"].alias("end"), s.alias("spans")))


def _tested(candidates: Column, ranges: Column, test: Callable[[Column, Column], Column]) -> Column:
    """Every candidate ``c`` with ``hit``: whether ``test`` holds with a span that overlaps it."""
    def hits(known: Column) -> Column:
        return F.transform(candidates, lambda c: F.struct(
            c.alias("c"), F.exists(known, lambda r: _overlaps(c, r) & F.exists(r["spans"], lambda s: test(c, s))).alias("hit")))
    return _let(ranges, hits)


def _without(candidates: Column, ranges: Column, test: Callable[[Column, Column], Column]) -> Column:
    """The candidates for which ``test`` holds with no overlapping span."""
    return F.transform(F.filter(_tested(candidates, ranges, test), lambda t: ~t["hit"]), lambda t: t["c"])


def _checked(matches: Column, kind: str) -> Column:
    return F.filter(matches, lambda m: _valid(kind, m["value"]))


def _strict(docs: DataFrame, text: str) -> DataFrame:
    clean = F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _OPEN + _CLOSE, _OTHER * 2)
    out = docs.withColumn("__clean", clean)
    for kind, needs, pattern in STRICT:
        out = out.withColumn(f"__{kind}", _checked(_matches(F.col("__clean"), kind, needs, pattern), kind))
    return out.withColumn("__base", F.concat(*(f"__{kind}" for kind, _, _ in STRICT)))


def _candidates(docs: DataFrame) -> DataFrame:
    """Add ``__loose``; of a number and a credential in the same place, the number."""
    for kind, needs, pattern in LOOSE:
        docs = docs.withColumn(f"__{kind}", _matches(F.col("__clean"), kind, needs, pattern))
    other = _without(F.col("__credential"), _ranges(F.col("__number")), lambda c, n: (n["start"] == c["start"]) & (n["end"] == c["end"]))
    return docs.withColumn("__loose", F.concat("__address", "__number", other))


def _ordinary_words(docs: DataFrame) -> DataFrame:
    """Some words of each text that no pattern finds anything in, as ``c`` like a candidate."""
    word = F.explode(F.slice(F.split("__clean", r"\s+", ORDINARY_WORDS + 1), 1, ORDINARY_WORDS)).alias("value")
    patterns = "|".join(pattern for _, _, pattern in LOOSE)
    return docs.select(word).filter((F.col("value") != "") & ~F.col("value").rlike(patterns)).select(F.struct("value").alias("c"))


def find_personal_data(docs: DataFrame, text: str = "text", training_documents: int = 5000, threshold: float = 0.8) -> DataFrame:
    """Add ``n_email, n_ip, n_card, n_phone``, the strict findings ``base_spans`` and all findings ``spans``.

    Spans are arrays of ``kind, start, end``: strict ones by kind as listed, then start;
    in ``spans`` the candidates follow that are named, near misses or score at least
    ``threshold``, under the kinds ``address``, ``number`` and ``credential``. The trees learn from the candidates in about
    ``training_documents`` documents, chosen by the hash of their text. A null text has no
    findings.
    """
    total = docs.count()
    share = min(1.0, training_documents / max(total, 1))
    chosen = F.pmod(F.xxhash64(F.col(text)), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = _candidates(_strict(docs.filter(chosen).select(text).distinct(), text))

    def rows(candidates: DataFrame, label: Column) -> DataFrame:
        return candidates.select(*(f().cast("double").alias(n) for n, f in zip(FEATURES, _features(F.col("c")))), label.cast("int").alias("label"))

    strict = F.concat(*(_ranges(F.col(f"__{kind}")) for kind, _, _ in STRICT))
    tested = sample.select(F.explode(_tested(F.col("__loose"), strict, _overlaps)).alias("t")).select("t.c", "t.hit")
    personal = _signed(F.col("c")) | F.col("hit")
    training = rows(tested, personal).unionByName(rows(_ordinary_words(sample), F.lit(0)))
    model = boosted_trees.fit(training.persist(), FEATURES, "label", leaf=25)
    training.unpersist()

    def added(c: Column) -> Column:
        return _signed(c) if model is None else _signed(c) | (boosted_trees.probability(model, _features(c)) >= threshold)

    found = _candidates(_strict(docs, text)).withColumn("__added", _without(F.col("__loose"), strict, _overlaps))
    found = found.withColumn("__added", F.filter("__added", added))

    def plain(spans: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    counts = {f"n_{kind}": F.size(f"__{kind}").cast("long") for kind, _, _ in STRICT}
    new = {**counts, "base_spans": plain("__base"), "spans": F.concat(plain("__base"), plain("__added"))}
    return found.select(*(docs[f"`{c}`"] for c in docs.columns if c.lower() not in new), *(v.alias(n) for n, v in new.items()))


def joined(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; of overlapping spans the first names the place."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    none = F.array().cast("array<string>")

    def add_chunk(so_far: Column, chunk: Column) -> Column:
        """Take the text up to the last end in the chunk from what is left."""
        first = so_far["at"]
        reach = F.greatest(first, F.array_max(F.transform(chunk, lambda s: s["end"])))

        def replace(part: Column) -> Column:
            def add(done: Column, s: Column) -> Column:
                fresh = F.array(part.substr(done["at"] - first + 1, s["start"] - done["at"]), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
                return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                                F.when(s["start"] >= done["at"], F.concat(done["pieces"], fresh)).otherwise(done["pieces"]).alias("pieces"))
            return F.aggregate(chunk, F.struct(first.alias("at"), none.alias("pieces")), add, lambda done: F.array_join(done["pieces"], ""))

        pieces = _let(so_far["left"].substr(F.lit(1), reach - first), replace)
        return F.struct(reach.alias("at"), so_far["left"].substr(reach - first + 1, F.length(so_far["left"])).alias("left"),
                        F.concat(so_far["done"], F.array(pieces)).alias("done"))

    start = F.struct(F.lit(0).alias("at"), text.alias("left"), none.alias("done"))
    result = F.aggregate(_let(ordered, _chunks), start, add_chunk, lambda x: F.concat(F.array_join(x["done"], ""), x["left"]))
    return F.when(F.size(spans) > 0, result).otherwise(text)
