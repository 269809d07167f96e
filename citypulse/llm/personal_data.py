"""Personal data in text: exact patterns, and boosted trees for what they miss.

E-mail addresses, IP addresses, payment cards and phone numbers in standard form are
found by pattern and check. High-recall generators also propose everything that looks
remotely alike: words around an "at" sign, runs of digit groups, and inside each run every
place where a layout of phones or cards fits, so that numbers next to each other are told
apart. Gradient-boosted trees judge these overlapping candidates by their format and the
words before them, a threshold calibrated for precision selects among them, and where
selected ones overlap the best stays.

Everything runs as column expressions, the trees included; a text is read once.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Matches that begin inside a longer run of the same characters are ruled out at once,
# so a long run is read once. \G allows one right after the match before it.
LOCAL = "A-Za-z0-9._%+-"
PATTERNS = {
    "email": rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9]){11,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
KINDS = list(PATTERNS)
PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Generators of candidates: anything around an at sign, and seven digits or more in any layout.
AT_SIGN = r"[^\s@<>()\[\]]{1,64}\s?(?:@|\(at\)|\[at\])\s?[^\s@<>()\[\]]{2,255}"
NUMBERS = r"[+(]?[0-9](?:[ ().\-/]{0,2}[0-9]){6,}+"
NEAR = 24  # characters of context before a candidate
# Single layouts inside a run of digit groups: (kind, fewest digits, most digits, pattern). Of
# overlapping candidates with equal scores the earlier layout stays, so longer ones come first.
LAYOUTS = [
    ("phone", 11, 11, r"\+1[ .-]?\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"),
    *[("phone", 9, 15, rf"\+[2-9][0-9]{{0,2}}(?:[ ().-]{{1,2}}[0-9]{{1,8}}){{{n}}}") for n in (5, 4, 3, 2, 1)],
    ("phone", 9, 15, r"\+[0-9]{9,15}"),
    ("card", 19, 19, r"[0-9]{4}(?:[ -][0-9]{4}){3}[ -][0-9]{3}"),
    ("card", 16, 16, r"[0-9]{4}(?:[ -][0-9]{4}){3}"),
    ("card", 14, 15, r"[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}"),
    ("card", 12, 12, r"[0-9]{4}(?:[ -][0-9]{4}){2}"),
    ("card", 12, 19, r"[0-9]{12,19}"),
    ("phone", 10, 10, r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-]?)[0-9]{3}[ .-]?[0-9]{4}"),
    *[("phone", 9, 12, rf"\(?0[0-9]{{1,4}}(?:[ ().\-/]{{1,2}}[0-9]{{2,8}}){{{n}}}") for n in (4, 3, 2, 1)],
]
# A layout starts and ends with whole numbers, and not between a country code and the rest.
EDGE_BEFORE = r"(?<![0-9+(])(?<![0-9]\.)(?<!\+[0-9]{1,3}[ .-]{0,2})"
EDGE_AFTER = r"(?![0-9]|\.[0-9])"


def _named(kind: str) -> Column:
    """The spans in the column of this name, labelled with it."""
    return label(F.col(kind), lambda _: F.lit(kind))


SPANS = "array<struct<kind:string,start:int,end:int>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """True if a string of digits passes the Luhn check."""
    backwards = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(backwards, i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + d - F.when(d > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _check(kind: str) -> Callable[[Column], Column]:
    """What a match must also satisfy to count as data of its kind."""

    def valid(match: Column) -> Column:
        value = match["value"]
        if kind == "ip":
            return value.rlike(rf"^{PART}(?:\.{PART}){{3}}$")
        if kind == "card":
            return F.when(F.length(_digits(value)).between(12, 19), luhn(_digits(value))).otherwise(False)
        if kind == "phone":
            return F.length(_digits(value)).between(9, 15)
        return F.lit(True)

    return valid


def _overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def by_place(a: Column, b: Column) -> Column:
    """Orders spans by start, then kind."""
    place = lambda span: F.array_position(F.array(*map(F.lit, KINDS)), span["kind"]).cast("int")
    return F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(place(a) - place(b))


def label(spans: Column, kind: Callable[[Column], Column]) -> Column:
    """Spans of matches: kind, start and end."""
    return F.transform(spans, lambda m: F.struct(kind(m).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches: value, before, start and end (code points, end exclusive).

    The text is split at the matches, and the lengths of all parts add up to places.
    """
    parts = F.zip_with(
        F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda before, value: F.struct(before.alias("before"), value.alias("value")),
    )
    kind = "array<struct<value:string,before:string,start:int,end:int>>"

    def add(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["before"])
        end = start + F.coalesce(F.length(part["value"]), F.lit(0))
        found = F.struct(
            part["value"].alias("value"), F.right(part["before"], F.lit(NEAR)).alias("before"),
            start.alias("start"), end.alias("end"),
        )
        return F.struct(
            end.alias("at"),
            F.when(part["value"].isNull(), acc["out"]).otherwise(F.concat(acc["out"], F.array(found))).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("out"))
    return F.aggregate(parts, start, add, lambda acc: acc["out"])


def inside(run: Column) -> Column:
    """Candidates inside a run of digit groups: wherever one of ``LAYOUTS`` fits, overlapping or not.

    They have the fields of ``matches``, and kind and layout (the number of the layout).
    """
    # The text is split where a layout begins. A blank in front keeps the first part apart.
    value = F.concat(F.lit(" "), run["value"])
    add = lambda acc, part: F.concat(acc, F.array(F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(-1)) + F.length(part)))

    def fitting(number: int, kind: str, fewest: int, most: int, pattern: str) -> Column:
        here = f"{EDGE_BEFORE}(?=({pattern}){EDGE_AFTER})"
        places = F.aggregate(F.split(value, here, -1), F.array().cast("array<int>"), add)
        fits = F.zip_with(F.regexp_extract_all(value, F.lit(here), F.lit(1)), places, lambda found, at: F.struct(
            found.alias("value"), F.right(F.concat(run["before"], F.left(run["value"], at)), F.lit(NEAR)).alias("before"),
            (run["start"] + at).alias("start"), (run["start"] + at + F.length(found)).alias("end"),
            F.lit(kind).alias("kind"), F.lit(number).alias("layout"),
        ))
        # The last place is the end of the text.
        return F.filter(fits, lambda c: F.length(_digits(c["value"])).between(fewest, most))

    return F.concat(*[fitting(i, *layout) for i, layout in enumerate(LAYOUTS)])


def format_features(value: Column, before: Column) -> dict[str, Column]:
    """What the trees see of a candidate: its layout and the words before it."""
    digits = F.length(_digits(value))
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)).cast("double")
    said = lambda pattern: before.rlike(pattern).cast("double")
    return {
        "digits": digits.cast("double"),
        "groups": count("[0-9]+"),
        "longest": F.coalesce(F.array_max(F.transform(
            F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)), F.length)), F.lit(0)).cast("double"),
        "plus": value.startswith("+").cast("double"),
        "brackets": count(r"\([0-9]+\)"),
        "slashes": count("/"),
        "dots": count(r"\."),
        "at": count("@|[(\\[]at[)\\]]"),
        "domain": value.rlike(r"[A-Za-z0-9-]\s?(?:\.|[(\[]dot[)\]])\s?[A-Za-z]{2,}$").cast("double"),
        "phone_word": said(r"(?i)\b(?:tel|phone|call|fax|mobile|cell|telefon|appel\w*|llam\w*)\b[^0-9]{0,12}$"),
        "card_word": said(r"(?i)\b(?:card|visa|mastercard|amex|karte|carte|tarjeta)\b[^0-9]{0,12}$"),
        "mail_word": said(r"(?i)\b(?:e-?mail|contact|write|reach)\b.{0,12}$"),
        "checked": F.when(digits.between(12, 19), luhn(_digits(value))).otherwise(False).cast("double"),
        "joined": said(r"[A-Za-z0-9_=\"'/.:-]$"),
    }


# Invented layouts the trees learn from: (text before, layout, personal or not). '#' is a digit, and
# '%' the digit with which a card passes its check.
EXAMPLES = [
    ("call ", "(###) ###-####", 1), ("tel ", "###-###-####", 1), ("phone: ", "### ### ####", 1),
    ("fax ", "0## #### ####", 1), ("mobile ", "0### ######", 1), ("reach me, cell ", "##########", 1),
    ("phone ", "###.###.####", 1), ("the office is ", "(###) ###-####", 1), ("tel. ", "0## / ### ## ##", 1),
    ("card ", "#### #### #### ####", 1), ("my visa ", "#### ###### #####", 1), ("card no. ", "################", 1),
    ("write to ", "name (at) host.org", 1), ("contact ", "some.one [at] site.com", 1), ("email ", "name@host .com", 1),
    ("order ", "##########", 0), ("id=", "############", 0), ("in ", "####-####", 0), ("on ", "####-##-## ##", 0),
    ("on ", "##/##/####", 0), ("version ", "#.#.#.####", 0), ("isbn ", "###-#-##-######-#", 0), ("sum ", "#######", 0),
    ("took ", "#.#########", 0), ("item ", "################", 0), ("and ", "################", 0), ("of ", "#### ####", 0),
    ("hash ", "###########", 0), ("token=\"", "########", 0), ("at ", "##.#### ##.####", 0), ("of ", "#########", 0),
    ("we met ", "me @ noon", 0), ("price ", "5 @ 20", 0), ("see ", "@handle @other", 0), ("def", "#######", 0),
    ("call ", "+1 (###) ###-####", 1), ("#.#.#.# ", "+1 (###) ###-####", 1), ("", "+1 ### ### ####", 1),
    ("at ", "+## ## #### ####", 1), ("and ", "+## ### #######", 1), ("####, ", "+##########", 1),
    ("(###) ###-#### ", "(###) ###-####", 1), ("###-### ", "###-###-####", 1), ("#### ", "(###) ###-####", 1),
    ("and ", "#### #### #### ###%", 1), ("#### #### ", "#### #### #### ###%", 1), ("#### ", "####-####-####-###%", 1),
    ("card ", "#### #### ###%", 1), ("card ", "#### #### ####", 0), ("tel 0## #### #### ", "0## #### ####", 1),
    ("#### ", "#### #### #### ####", 0), ("", "#### #### #### ####", 0), ("#### ", "#### #### ####", 0),
    ("call ", "(###) ###-#### (###) ###-####", 0), ("tel ", "###-###-#### ###.##", 0), ("card ", "#### #### #### #### ####", 0),
    ("call ", "+1 (###) ###-#### ###.###.##.###", 0), ("and ", "(###) ###-#### ####", 0), ("phone ", "### ### #### ### ### ####", 0),
    ("pages ", "###-### ###-###", 0), ("of ", "# # # # # # # #", 0), ("range ", "####/####", 0),
]


@dataclass
class Model:
    """Boosted trees as a column expression, and the score that a candidate needs."""

    trees: list[tuple[float, tuple]]
    threshold: float

    def score(self, features: dict[str, Column]) -> Column:
        """Probability that a candidate is personal data."""
        columns = list(features.values())

        def value(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, limit, low, high = node
            return F.when(columns[feature] <= limit, value(low)).otherwise(value(high))

        total = reduce(lambda a, b: a + b, (F.lit(w) * value(t) for w, t in self.trees))
        return 1 / (1 + F.exp(-2 * total))


def read_trees(description: str) -> list[tuple[float, tuple]]:
    """(weight, tree) pairs from a fitted model's description.

    A tree is (prediction,) or (feature, limit, tree up to the limit, tree above it).
    """
    found, lines = [], iter(description.splitlines())

    def node() -> tuple:
        line = next(lines).strip()
        if line.startswith("Predict"):
            return (float(line.split(":")[1]),)
        feature, limit = re.match(r"If \(feature (\d+) <= ([-\d.eE]+)\)", line).groups()
        low = node()
        next(lines)  # Else
        return int(feature), float(limit), low, node()

    for line in lines:
        if m := re.match(r"\s*Tree \d+ \(weight ([-\d.eE]+)\)", line):
            found.append((float(m[1]), node()))
    return found


def train(spark: SparkSession, rows: int = 6000, precision: float = 0.99) -> Model:
    """Fit the trees on ``rows`` candidates drawn from ``EXAMPLES`` with random digits.

    A fifth of them is held out, and the threshold is the lowest score at which that
    share of the held-out candidates above it is personal.
    """
    examples = F.array(*[
        F.struct(F.lit(b).alias("before"), F.lit(v).alias("layout"), F.lit(float(y)).alias("label")) for b, v, y in EXAMPLES
    ])
    drawn = spark.range(rows).select("id", F.element_at(examples, (F.col("id") % len(EXAMPLES) + 1).cast("int")).alias("e"))
    value = F.array_join(F.transform(
        F.sequence(F.lit(1), F.length("e.layout")),
        lambda i: F.when(F.substring("e.layout", i, F.lit(1)) == "#", F.pmod(F.xxhash64("id", i), F.lit(10)).cast("string"))
        .otherwise(F.substring("e.layout", i, F.lit(1))),
    ), "")
    valid = F.filter(F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.replace("value", F.lit("%"), d.cast("string"))),
                     lambda v: luhn(_digits(v)))
    seen = drawn.select("id", "e.label", F.translate("e.before", "#", "5").alias("before"), value.alias("value")).withColumn(
        "value", F.when(F.contains("value", F.lit("%")), valid[0]).otherwise(F.col("value")))
    features = format_features(F.col("value"), F.col("before"))
    table = seen.select("id", "label", *[c.alias(n) for n, c in features.items()]).coalesce(1)
    held_out = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    vectors = VectorAssembler(inputCols=list(features), outputCol="features").transform(table)
    fitted = GBTClassifier(maxIter=24, maxDepth=5, stepSize=0.3, seed=7).fit(vectors.where(~held_out))
    model = Model(read_trees(fitted.toDebugString), 1.0)
    scored = table.where(held_out).select("label", model.score({n: F.col(n) for n in features}).alias("score"))
    above = Window.orderBy(F.desc("score")).rangeBetween(Window.unboundedPreceding, 0)
    lowest = scored.select("score", F.avg("label").over(above).alias("right")).where(F.col("right") >= precision)
    model.threshold = lowest.agg(F.coalesce(F.min("score"), F.lit(1.0))).first()[0]
    return model


def find(docs: DataFrame, model: Model, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Personal data per document: key, base and added (arrays of kind, start, end).

    ``base`` holds the spans found by pattern; ``added`` those the model selects among the
    other candidates, none of which touches a base span or an added one with a better score.
    Places count code points and ends are exclusive. Null texts count as empty;
    documents without findings have empty arrays. Other columns are not read.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast("array<struct<value:string,before:string,start:int,end:int>>")
    rows = docs.select(F.col(key).alias("id"), t.alias("t")).select(
        "id", "t", F.contains("t", F.lit("@")).alias("signs"), F.col("t").rlike("[0-9]").alias("digits"),
        F.col("t").rlike(r"[(\[]at[)\]]").alias("spelled"),
    )
    needs = {"email": F.col("signs")}
    found = rows.select(
        "id",
        *[F.when(needs.get(k, F.col("digits")), F.filter(matches(F.col("t"), p), _check(k))).otherwise(none).alias(k)
          for k, p in PATTERNS.items()],
        F.when(F.col("signs") | F.col("spelled"), matches(F.col("t"), AT_SIGN)).otherwise(none).alias("_signs"),
        F.when(F.col("digits"), matches(F.col("t"), NUMBERS)).otherwise(none).alias("_numbers"),
    )
    base = F.array_sort(F.concat(*[_named(k) for k in KINDS]), by_place)
    # Whatever has no layout of its own comes last among equals.
    whole = lambda found: F.transform(found, lambda m: F.struct(
        m["value"].alias("value"), m["before"].alias("before"), m["start"].alias("start"), m["end"].alias("end"),
        F.when(m["value"].rlike(r"@|[(\[]at[)\]]"), "email").when(F.length(_digits(m["value"])) > 12, "card")
        .otherwise("phone").alias("kind"), F.lit(len(LAYOUTS)).alias("layout"),
    ))
    candidates = F.concat(whole(F.col("_signs")), whole(F.col("_numbers")), F.flatten(F.transform("_numbers", inside)))
    found = found.select("id", candidates.alias("candidates"), base.alias("base"))
    open_ = found.select("id", "base", F.filter(
        "candidates", lambda c: ~F.exists("base", lambda b: _overlap(b, c))
    ).alias("candidates"))
    # The trees read every feature many times, so each is computed once before.
    seen = F.transform("candidates", lambda c: F.struct(c.alias("c"), F.struct(
        *[f.alias(n) for n, f in format_features(c["value"], c["before"]).items()]).alias("features")))
    names = format_features(F.lit(""), F.lit(""))
    # Fields in the order that decides between overlapping candidates.
    scored = F.transform(seen, lambda s: F.struct(
        (-model.score({n: s["features"][n] for n in names})).alias("below"), s["c"]["layout"].alias("layout"),
        s["c"]["start"].alias("start"), s["c"]["end"].alias("end"), s["c"]["kind"].alias("kind"),
    ))
    chosen = F.array_sort(F.filter(scored, lambda c: -c["below"] >= model.threshold))

    def keep(acc: Column, span: Column) -> Column:
        return F.when(F.exists(acc, lambda a: _overlap(a, span)), acc).otherwise(F.concat(acc, F.array(span)))

    added = F.array_sort(F.aggregate(label(chosen, lambda c: c["kind"]), F.array().cast(SPANS), keep), by_place)
    return open_.select(F.col("id").alias(key), "base", added.alias("added"))


def write_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, in order of place, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
