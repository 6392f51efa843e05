"""Finds secrets in texts: known forms, and strings that look random.

A character Markov model of random strings and one of ordinary identifiers score
every long unbroken run of characters; a run whose log-likelihood ratio is high
enough is a span of its own, beside those of the known forms.
"""

from __future__ import annotations

import math
import string
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from costcube.llm.quality import bound
from costcube.llm.text import kept, read_table, whole_text

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Runs that the models judge.
RUN = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Documents from which the models take their labelled samples.
SAMPLE_DOCUMENTS = 1000
#: Words that each of them, and the list above, adds to the ordinary samples at most.
SAMPLE_WORDS = 45
#: Pairs seen after a character before they count as much as the kinds of characters do.
PRIOR = 200.0
#: Least mean ratio of a random string where too few documents are there to set it.
DEFAULT_LEAST = 0.5
MASK = "[secret]"
#: Words of code and of file systems, as labelled samples beside those of the documents.
CODE_WORDS = """
    abstract access account adapter address async attribute author backup base batch binary block buffer build byte cache callback channel class
    client cluster code commit config connection console constant container context controller core data database default device display document
    download dynamic error event example exception factory field file filter folder format function handler hash host http image import index input
    integer item java length library listener logger main manager master message method migration model module monitor name node object path pattern
    pool prefix private process program protocol provider proxy public python query queue range read record reference registry release remote render
    report repository request resource response result role root route rule runtime schema scope script search section select sequence serial server
    service session setting share single singleton site size socket source specification stack standard state static status storage stream string
    style subject switch symbol sync system table target task template test text thread time timeout token tools trace transaction transfer type unit
    update upload user util value variable vector version view virtual volume widget window work wrapper write
"""
_STEP = 1000


def _spans(text: Column, pattern: str, kind: str, rank: int, wanted=None) -> Column:
    """Structs of start, rank, end, kind and found for all matches; ``wanted`` filters them by their text.

    The gaps between matches give the positions. Matches are taken by the thousand,
    so that long lists don't grow one copy at a time.
    """
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,found:string>>")

    def located(found: Column) -> Column:
        pairs = F.arrays_zip(found.alias("found"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found)).alias("gap"))
        state = lambda at, out: F.struct(at.cast("int").alias("at"), out.alias("out"))

        def add(s: Column, x: Column) -> Column:
            start = s["at"] + F.length(x["gap"])
            end = start + F.length(x["found"])
            return state(end, F.concat(s["out"], F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), x["found"].alias("found")))))

        def add_many(all_: Column, s: Column, i: Column) -> Column:
            return bound(F.aggregate(F.slice(all_, i * _STEP + 1, F.lit(_STEP)), state(s["at"], empty), add), lambda more: state(more["at"], F.concat(s["out"], more["out"])))

        return bound(pairs, lambda p: F.aggregate(F.sequence(F.lit(0), F.expr("0") + F.floor((F.size(p) - 1) / _STEP).cast("int")), state(F.lit(0), empty), lambda s, i: add_many(p, s, i))["out"])

    spans = bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda found: F.when(F.size(found) > 0, located(found)).otherwise(empty))
    return F.filter(spans, lambda x: wanted(x["found"])) if wanted else spans


def _pairs(run: Column) -> Column:
    """For each two neighbouring characters, one number that stands for both."""
    codes = F.transform(F.filter(F.split(run, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    return bound(codes, lambda c: F.transform(F.slice(c, F.lit(2), F.greatest(F.size(c) - 1, F.lit(0))), lambda x, i: F.get(c, i) * len(ALPHABET) + x))


def _ordinary_forms(words: Column, number: Column) -> Column:
    """Identifiers, constants, class names and paths, each of three words, and numbers, dates, alphabets and separators."""
    day = F.date_add(F.lit("2000-01-01").cast("date"), (number % 10_000).cast("int")).cast("string")
    plain = F.array(F.lit(string.ascii_lowercase), F.lit(string.ascii_uppercase), F.lit(string.digits * 2), *(F.lit(c * 24) for c in "-_=/"), number.cast("string"), F.concat(F.lit("/report_"), day, F.lit("/log-"), day))
    three = F.transform(F.filter(F.sequence(F.lit(0), F.size(words) - 3), lambda i: i % 3 == 0), lambda i: F.slice(words, i + 1, F.lit(3)))
    joined = lambda by: (lambda w: F.array_join(w, by))
    camel = lambda w: F.array_join(F.transform(w, F.initcap), "")
    forms = (joined("_"), joined("-"), lambda w: F.concat(F.lit("/"), joined("/")(w)), lambda w: F.upper(joined("_")(w)), camel, lambda w: F.concat(joined("/")(w), F.lit("2/"), camel(w)), joined("="))
    return F.concat(plain, F.when(F.size(words) > 2, F.flatten(F.transform(three, lambda w: F.array(*(form(w) for form in forms))))).otherwise(F.array()))


def _smoothed(counts: dict[int, int]) -> list[float]:
    """Chance of each character after each other. What was rarely seen follows from the kinds of both characters."""
    size = len(ALPHABET)
    kind = [0 if c.isupper() else 1 if c.islower() else 2 if c.isdigit() else 3 + "+/_=-".index(c) for c in ALPHABET]
    members = [kind.count(k) for k in range(8)]
    kinds = [[1.0] * 8 for _ in range(8)]
    for pair, n in counts.items():
        kinds[kind[pair // size]][kind[pair % size]] += n
    chance = []
    for a in range(size):
        row = [counts.get(a * size + b, 0) for b in range(size)]
        expected = [kinds[kind[a]][kind[b]] / sum(kinds[kind[a]]) / members[kind[b]] for b in range(size)]
        chance += [(n + PRIOR * e) / (sum(row) + PRIOR) for n, e in zip(row, expected, strict=True)]
    return chance


class Model(NamedTuple):
    ratios: list[float]  #: log-likelihood ratio, random against ordinary, of each character after each other
    least: float  #: least mean ratio of a random string


def _mean_ratio(ratios: list[float], run: Column) -> Column:
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")
    return bound(_pairs(run), lambda p: F.aggregate(p, F.lit(0.0), lambda s, x: s + F.get(table, x)) / F.size(p))


def train(documents: DataFrame) -> Model:
    """Learns both models, and the ratio that tells them apart, from labelled samples.

    The samples come from at most ``SAMPLE_DOCUMENTS`` documents, chosen by a hash of the
    id. ``SAMPLE_WORDS`` words of each, and as many of ``CODE_WORDS``, count as ordinary once they are
    joined as names, constants, classes and paths are; digests of the ids, written in base 16,
    base 64, capitals and small letters, count as random. The models learn from three quarters of
    the documents. On the others, the least ratio is set between the highest of ordinary and the
    lowest of random samples. Only counts of character pairs and these two ratios reach the driver.
    """
    chosen = documents.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS)
    sample = documents.select("doc_id", "text").join(chosen, "doc_id", "left_semi")
    key = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = lambda salt: F.sha2(F.concat(key, F.lit(salt)), 256)
    base64 = lambda salt, other="[^A-Za-z0-9+/=]": F.regexp_replace(F.base64(F.unhex(digest(salt))), other, "")
    random = F.array(digest("a"), base64("b"), F.upper(base64("c", "[^A-Za-z0-9]")), F.lower(base64("d", "[^A-Za-z0-9]")))
    own = F.transform(F.regexp_extract_all(whole_text(), F.lit(r"[A-Za-z]{3,}"), F.lit(0)), F.lower)
    code = F.split(F.lit(" ".join(CODE_WORDS.split())), " ")
    # Code words come in another order for each document, so that all sorts of them meet.
    mixed = F.transform(F.array_sort(F.transform(code, lambda w: F.struct(F.xxhash64(w, key).alias("turn"), w.alias("word")))), lambda x: x["word"])
    kinds = F.array(F.struct(F.lit(True).alias("random"), random.alias("runs")), *(F.struct(F.lit(False).alias("random"), _ordinary_forms(F.slice(w, 1, SAMPLE_WORDS), F.abs(F.xxhash64(key, F.lit(2)))).alias("runs")) for w in (own, mixed)))
    labelled = sample.select((F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)) > 0).alias("learn"), F.inline(kinds)).select("learn", "random", F.explode("runs").alias("run"))
    labelled = kept(labelled.where(F.length("run") > 1))
    counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
    for r in labelled.where("learn").select("random", F.explode(_pairs(F.col("run"))).alias("pair")).groupBy("random", "pair").count().collect():
        counts[r.random][r.pair] = r["count"]
    ratios = [math.log(a / b) for a, b in zip(_smoothed(counts[True]), _smoothed(counts[False]), strict=True)]
    scored = labelled.where(~F.col("learn") & (F.length("run") >= 20)).select("random", _mean_ratio(ratios, F.col("run")).alias("ratio"))
    edges = scored.agg(F.percentile_approx(F.when(~F.col("random"), F.col("ratio")), 0.9999), F.percentile_approx(F.when(F.col("random"), F.col("ratio")), 0.01)).first()
    return Model(ratios, sum(edges) / 2 if None not in tuple(edges) else DEFAULT_LEAST)


def find_spans(model: Model, text: Column) -> Column:
    """All spans of a text by start and kind: the known forms, then ``random`` runs."""
    return F.array_sort(
        F.concat(
            _spans(text, ASSIGN, "assign", 0, lambda m: F.length(F.regexp_extract(m, ASSIGN, 2)) >= 12),
            _spans(text, ACCESS, "access", 1),
            _spans(text, HEX, "hex", 2),
            _spans(text, RUN, "random", 3, lambda m: _mean_ratio(model.ratios, m) >= model.least),
        )
    )


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def scan(documents: DataFrame) -> DataFrame:
    """Counts and places of the secrets in every whole text.

    A null text counts as empty and has no spans. Rows with the same id get a result
    each; an empty table gives no rows.
    """
    found = documents.select("doc_id", find_spans(train(documents), whole_text()).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda x: x["kind"] != "random")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every secret replaced by ``[secret]``; others stay as they are.

    Columns stay those of the input, ``n_chars`` with them if there is one.
    """
    found = documents.select(F.struct("*").alias("row"), find_spans(train(documents), F.coalesce(F.col("text"), F.lit(""))).alias("spans"))
    text = F.col("row.text")
    state = lambda at, out: F.struct(at.cast("int").alias("at"), out.alias("out"))

    def cut(s: Column, x: Column) -> Column:
        piece = F.concat(F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(MASK))
        return F.when(x["start"] >= s["at"], state(x["end"], F.concat(s["out"], F.array(piece)))).otherwise(state(F.greatest(s["at"], x["end"]), s["out"]))

    pieces = F.aggregate("spans", state(F.lit(0), F.array().cast("array<string>")), cut, lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    masked = found.withColumn("masked", F.when(F.size("spans") > 0, pieces).otherwise(text))
    changed = {"text": F.col("masked"), "n_chars": F.when(F.size("spans") > 0, F.length("masked").cast("long")).otherwise(F.col("row.n_chars")) if "n_chars" in documents.columns else None}
    return masked.select(*(changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in documents.columns))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of all documents."""
    return scan(read_table(spark, folder, "documents"))
