"""Surrogates for personal data: keyed, of the same kind, consistent across documents.

E-mail addresses, phone numbers, IP addresses (versions 4 and 6), card numbers,
keys and titled names are found in every text. Each distinct value gets a made-up value drawn
with a secret key: of the same form, for names also of the same gender and
script. Once a text names a person with a title, the full name and the family
name are replaced without one, too, by the parts of the same surrogate.
A value has one surrogate wherever it occurs, whatever its spelling,
and a check over the whole corpus keeps the surrogates of different values apart.
"""

from __future__ import annotations

import hmac
import re
import secrets
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentflow.llm.common import once, small_batches, stored
from rentflow.sources.tables import scan_table

#: Titles by the gender that they tell; the dot is optional.
TITLES = {"m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "господин"], "f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "госпожа"], "n": ["Dr", "Prof"]}
FIRST = {
    ("m", "latin"): ["Adam", "Bruno", "Carl", "David", "Emil", "Felix", "Georg", "Hugo", "Ivan", "Jonas", "Karim", "Leo", "Martin", "Nils", "Oscar", "Paul"],
    ("f", "latin"): ["Alice", "Berta", "Clara", "Diana", "Emma", "Flora", "Greta", "Helena", "Ines", "Julia", "Karin", "Laura", "Maria", "Nora", "Olivia", "Paula"],
    ("m", "cyrillic"): ["Алексей", "Борис", "Виктор", "Григорий", "Дмитрий", "Иван", "Кирилл", "Максим"],
    ("f", "cyrillic"): ["Алина", "Вера", "Галина", "Дарья", "Елена", "Ирина", "Ксения", "Мария"],
    ("m", "greek"): ["Ανδρέας", "Γιώργος", "Δημήτρης", "Κώστας", "Μιχάλης", "Νίκος", "Πέτρος", "Σπύρος"],
    ("f", "greek"): ["Άννα", "Ελένη", "Ιωάννα", "Κατερίνα", "Μαρία", "Σοφία", "Χριστίνα", "Όλγα"],
}
#: Family names are built from a beginning and an ending.
LAST = {"latin": (["Al", "Ber", "Cor", "Dal", "El", "Far", "Gar", "Hal", "Kal", "Lin", "Mar", "Nor", "Ros", "Sal", "Tor", "Wal"], ["berg", "dale", "dorf", "field", "ford", "holm", "land", "mann", "mont", "stein", "ston", "wood"]),
        "cyrillic": (["Бел", "Вол", "Гор", "Зим", "Кор", "Лес", "Мор", "Пол"], ["енко", "ских", "чук", "няк"]),
        "greek": (["Δελη", "Καρα", "Παπα", "Χατζη"], ["αντωνίου", "βασιλείου", "γεωργίου", "δημητρίου", "ιωάννου", "νικολάου", "στεφάνου", "χρήστου"])}
_TITLE = "|".join(t for titles in TITLES.values() for t in titles)
KINDS = {
    "email": r"(?<![\w.+-])[\w.+-]*\w@\w[\w-]*(?:\.\w[\w-]*)+",
    "secret": r"\b(?=[0-9a-fA-F]*\d)(?=[0-9a-fA-F]*[a-fA-F])[0-9a-fA-F]{32,}\b",
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\d]|\.\d)",
    "ip6": r"(?<![\w:])[23fF][\da-fA-F]{3}(?:(?::[\da-fA-F]{1,4}){7}|(?::[\da-fA-F]{1,4}){0,5}:(?::[\da-fA-F]{1,4}){1,6})(?![\w:])",
    # international with at least eight digits, (012) 345-6789, or 030 1234567
    "phone": r"(?=\+(?:[ .()-]{0,2}\d){8})\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,4}\b|\(\d{3}\) ?\d{3}-\d{4}\b"
             r"|(?<![\w.,/+-])0\d{2,4}[ /-]\d{6,8}(?![\w-]|[.,]\d)",
    "card": r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "name": rf"\b(?:{_TITLE})\.? (?:[^\W\d_a-zа-яß-ÿά-ώ][^\W\d_]+[ -]?){{1,3}}\b",
}
PATTERNS = {kind: re.compile(pattern) for kind, pattern in KINDS.items()}
DIGIT = re.compile(r"\d")
ENTITY = "array<struct<start:int,end:int,kind:string,value:string>>"


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of the personal data in a text; where two overlap, the earlier one counts."""
    # Most texts hold none of these signs, so most patterns need not run.
    kinds = ["email"] if "@" in text else []
    if DIGIT.search(text):
        kinds += ["secret", "ip", "ip6", "phone", "card"]
    if any(title in text for titles in TITLES.values() for title in titles):
        kinds.append("name")
    found = sorted((m.start(), k, m.end(), kind) for k, kind in enumerate(kinds) for m in PATTERNS[kind].finditer(text))
    kept: list[tuple[int, int, str]] = []
    for start, _, end, kind in found:
        if not kept or start >= kept[-1][1]:
            kept.append((start, end, kind))
    return kept


def name_parts(spelling: str) -> tuple[str, list[str]]:
    """Gender that the title tells (n: none) and the words of a name, which may have no title."""
    title, _, rest = spelling.strip(" -").partition(" ")
    gender = next((g for g, titles in TITLES.items() if rest and title.rstrip(".") in titles), "")
    return gender or "n", re.split(r"[ -]+", rest if gender else spelling.strip(" -"))


def find_mentions(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and common form of the personal data in a text, with later and earlier mentions of titled names.

    A family name stands for the person of that name who was named last before it, or else first after it.
    """
    found = find_entities(text)
    titled = [(start, *name_parts(text[start:end])) for start, end, kind in found if kind == "name"]
    if not titled:
        return [(start, end, kind, key_of(kind, text[start:end])) for start, end, kind in found]
    # places of each full name by its family name
    people: dict[str, dict[tuple[str, ...], list[tuple[int, str]]]] = {}
    for start, gender, words in titled:
        folded = tuple(w.casefold() for w in words)
        people.setdefault(folded[-1], {}).setdefault(folded, []).append((start, gender))
    spellings = {re.escape(part) for start, end, kind in found if kind == "name" for part in bare_names(text[start:end])}
    bare = re.compile(rf"\b(?:{'|'.join(sorted(spellings, key=lambda part: (-len(part), part)))})\b")
    at, spots = 0, []
    for start, end, kind in [*found, (len(text), len(text), "")]:
        spots += [(m.start(), m.end(), "name") for m in bare.finditer(text, at, start)]
        if kind:
            spots.append((start, end, kind))
        at = end

    def person(start: int, spelling: str) -> str:
        gender, words = name_parts(spelling)
        folded = tuple(w.casefold() for w in words)
        best = None
        for name, places in people[folded[-1]].items():
            told = {g for _, g in places} - {"n"}
            if name[-len(folded):] != folded or (gender != "n" and told and gender not in told):
                continue
            k = bisect_right(places, (start, "z")) - 1
            near = (len(name) > 1, k >= 0, places[k][0] if k >= 0 else -places[0][0])
            if best is None or near > best[0]:
                own = gender if gender != "n" else min(told) if len(told) == 1 else places[max(k, 0)][1]
                best = near, f"{own} {' '.join(name)}"
        return best[1]

    return [(start, end, kind, person(start, text[start:end]) if kind == "name" else key_of(kind, text[start:end])) for start, end, kind in spots]


def bare_names(spelling: str) -> set[str]:
    """The full name and the family name of a titled name, as they are written."""
    full = spelling.strip(" -").partition(" ")[2]
    return {full, re.split(r"[ -]+", full)[-1]}


def key_of(kind: str, spelling: str) -> str:
    """What all spellings of one value have in common."""
    if kind in ("phone", "card"):
        return re.sub(r"\D", "", spelling)
    if kind == "name":
        gender, words = name_parts(spelling)
        return f"{gender} {' '.join(words).casefold()}"
    return spelling.casefold()


def script_of(name: str) -> str:
    """The script of a name's first letter, in lower case."""
    return unicodedata.name(name[:1] or "a", "latin").partition(" ")[0].lower()


@cache
def letters_like(letter: str) -> list[str]:
    """Letters near this one that share its script, in lower case."""
    near = map(chr, range(max(ord(letter) - 64, 0), min(ord(letter) + 64, 0x10FFFF)))
    return [c for c in near if c.isalpha() and c == c.lower() and script_of(c) == script_of(letter)] or [letter]


def draw(secret: bytes, kind: str, value: str, attempt: int) -> str:
    """The surrogate of a value in its common form; another for each attempt.

    From the third attempt on surrogates grow longer than their value, so that
    there are enough of them however many values share one short form.
    """
    seed = hmac.digest(secret, f"{kind}\0{value}\0{attempt}".encode("utf-8", "surrogatepass"), "sha512")
    number = int.from_bytes(seed)

    def pick(options: list[str]) -> str:
        nonlocal number
        number, k = divmod(number, len(options))
        return options[k]

    if kind == "name":
        gender, _, rest = value.partition(" ")
        script = script_of(rest)
        words = re.split(r"[ -]+", rest)
        if script not in LAST:  # no lists: other letters of the same script
            words[-1] += words[-1][-1] * attempt
            return f"{gender} {' '.join(''.join(pick(letters_like(c)) for c in word) for word in words)}"
        last = "".join(pick(part) for part in LAST[script])
        for _ in range(attempt):  # more names than the lists hold: one more family name for each attempt
            last += "-" + "".join(pick(part) for part in LAST[script])
        first = [pick(FIRST[gender if gender != "n" else pick(["m", "f"]), script]) for _ in words[1:]]
        return f"{gender} {' '.join([*first, last]).lower()}"
    if kind == "ip" and attempt < 3:
        # private addresses, then those that are never given out
        return ".".join([pick([str(k) for k in range(240, 256)]) if attempt else "10", *(pick([str(k) for k in range(256)]) for _ in range(3))])
    if kind in ("ip", "ip6"):  # the range kept for examples
        return ":".join(["2001", "db8", *(f"{number >> 16 * k & 0xFFFF:x}" for k in range(6))])
    extra = max(attempt - 1, 0)
    if kind in ("phone", "card"):
        value += "0" * extra
    elif kind == "email":
        value = "a" * extra + value
    keep = len(value) - len(value.split("@")[-1].rpartition(".")[2]) if kind == "email" else len(value)
    changed = []
    for k, char in enumerate(value):
        if k % 40 == 39:
            number = int.from_bytes(hmac.digest(secret, seed + bytes([k // 40 % 256]), "sha512"))
        if k >= keep or (kind == "phone" and k == 0) or not char.isalnum():
            changed.append(char)
        elif char.isdigit():
            changed.append(pick(list("0123456789")))
        else:
            changed.append(pick(list("abcdef" if kind == "secret" else "abcdefghijklmnopqrstuvwxyz")))
    return "".join(changed)


def dress(kind: str, surrogate: str, spelling: str) -> str:
    """Write a surrogate the way the original was written: separators, capitals, title."""
    if kind in ("phone", "card"):
        digits = iter(re.sub(r"\D", "", surrogate))
        return re.sub(r"\d", lambda _: next(digits), spelling) + "".join(digits)
    if kind == "name":
        title, _, rest = spelling.partition(" ")
        if not rest or not any(title.rstrip(".") in titles for titles in TITLES.values()):
            title, rest = "", spelling
        # a mention of the family name alone gets the surrogate's family name
        own = " ".join(surrogate.split(" ")[1:][-len(name_parts(spelling)[1]):])
        name = re.sub(r"[^\W\d_]+", lambda m: m[0].capitalize(), own)
        return (title and f"{title} ") + (name.upper() if rest.isupper() and len(rest) > 1 else name) + rest[len(rest.rstrip(' -')):]
    if kind in ("ip", "ip6"):
        return surrogate
    return "".join(s.upper() if o.isupper() else s for s, o in zip(surrogate, spelling, strict=True)) if len(surrogate) == len(spelling) else surrogate


def entities(docs: DataFrame) -> DataFrame:
    """row, doc_id, text, found (the personal data of the text) of every document; null texts have none."""

    @once(ENTITY)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: [
            {"start": start, "end": end, "kind": kind, "value": value} for start, end, kind, value in find_mentions(text or "")])

    return docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text").withColumn("found", find("text"))


def distinct_surrogates(values: DataFrame, secret: bytes) -> DataFrame:
    """kind, value, surrogate for every distinct (kind, value); no two share a surrogate, none is a real value."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(surrogate=[draw(secret, *row) for row in zip(frame["kind"], frame["value"], frame["attempt"], strict=True)])

    values = stored(values.select("kind", "value").distinct(), "personal-values")
    taken = values.select("kind", F.col("value").alias("surrogate"))
    open_values, done = values.withColumn("attempt", F.lit(0)), None
    while True:
        drawn = stored(open_values.mapInPandas(run, "kind string, value string, attempt int, surrogate string"), "surrogates")
        first = drawn.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        first = first.join(taken, ["kind", "surrogate"], "left_anti")
        settled = stored(drawn.join(first, ["kind", "surrogate", "value"], "left_semi"), "surrogates")
        done = settled if done is None else done.unionByName(settled)
        taken = taken.unionByName(settled.select("kind", "surrogate"))
        open_values = drawn.join(settled, ["kind", "value"], "left_anti").select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        if open_values.isEmpty():
            return done.select("kind", "value", "surrogate")


def with_known_genders(mentions: DataFrame) -> DataFrame:
    """Give names with neutral titles the gender that other texts tell, where they tell one only."""
    name = F.substring_index("value", " ", 1).alias("gender"), F.expr("substring(value, 3)").alias("name")
    names = mentions.filter("kind = 'name'").select(*name).distinct()
    told = names.groupBy("name").agg(F.collect_set("gender").alias("genders")).filter("size(genders) = 2 and array_contains(genders, 'n')")
    better = told.select(F.lit("name").alias("kind"), F.concat(F.lit("n "), "name").alias("value"),
                         F.concat(F.array_max(F.array_remove("genders", "n")), F.lit(" "), "name").alias("settled"))
    return mentions.join(better, ["kind", "value"], "left").withColumn("value", F.coalesce("settled", "value")).drop("settled")


def replace_personal_data(docs: DataFrame, secret: bytes) -> DataFrame:
    """doc_id, text with surrogates, n_replaced of every document.

    Who knows ``secret`` can test guesses of the real values, so keep it apart from the texts.
    Null and empty texts stay as they are. Repeated rows get the same text. An empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    found = stored(entities(docs).filter(F.size("found") > 0), "personal-data")
    mentions = with_known_genders(found.select("row", F.explode("found").alias("m")).select("row", "m.*"))
    known = distinct_surrogates(mentions, secret)

    @F.pandas_udf("string")
    def rewrite(texts: pd.Series, spots: pd.Series) -> pd.Series:
        rows = []
        for text, own in zip(texts, spots, strict=True):
            parts, at = [], 0
            for spot in own:
                parts += [text[at : spot["start"]], dress(spot["kind"], spot["surrogate"], text[spot["start"] : spot["end"]])]
                at = spot["end"]
            rows.append("".join([*parts, text[at:]]))
        return pd.Series(rows, dtype=object)

    spots = mentions.join(known, ["kind", "value"]).groupBy("row").agg(
        F.array_sort(F.collect_list(F.struct("start", "end", "kind", "surrogate"))).alias("spots"))
    changed = found.select("row", "doc_id", "text").join(spots, "row").select(
        "doc_id", rewrite("text", "spots").alias("text"), F.size("spots").alias("n_replaced"))
    clean = entities(docs).filter(F.size("found") == 0).select("doc_id", "text", F.lit(0).alias("n_replaced"))
    return clean.unionByName(changed)


def private_documents(spark: SparkSession, folder: str, secret: bytes | None = None) -> DataFrame:
    """Every document with surrogates in place of its personal data.

    Without a ``secret``, a new random one serves this call: the surrogates then differ from those of any other call.
    """
    return replace_personal_data(scan_table(spark, folder, "documents"), secret or secrets.token_bytes(32))
