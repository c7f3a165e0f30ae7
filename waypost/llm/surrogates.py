"""Replacing personal data by surrogates.

Found are e-mail addresses, phone numbers, IPv4 addresses, card numbers,
secrets given to a name such as token or password, and persons named with a
title or a known given name.  Each entity gets a surrogate of its own kind,
drawn by a secret key from the entity itself, so one entity has one surrogate
in all documents.  A surrogate looks like the original: digits stand for
digits, letters for letters of the same script and case, separators stay, a
valid card number stays valid, and a given name keeps its gender.

Entities are compared without regard to case, and phone and card numbers
without separators.  The parts of a person's name have surrogates of their own,
so "Mrs Smith" and "Anna Smith" still share a name.  A name takes in all
capitalised words, initials and joined parts that follow.

Two entities of a kind must not get the same surrogate, nor one that is itself
found in the texts.  All distinct entities are checked together; the losers of
a conflict draw again until none is left.  Given names and initials instead
change places within their list: each gets another one, and no two the same.  Only those redrawn are joined back
to the documents, by document.

A null text stays null; texts without entities stay as they are.  Each row is
treated alone, also when a doc_id repeats.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waypost.llm.work import map_texts, numbered, saved, unused

GIVEN = {
    "female": "Anna Maria Emma Laura Julia Sophie Claire Elena Carmen Lucia Mary Linda Susan Karen Sarah Helga Ingrid Monika Camille Isabel".split(),
    "male": "John James Robert David Michael Thomas Peter Paul Hans Klaus Stefan Pierre Jean Louis Carlos Juan Miguel Pablo Andrew Daniel".split(),
    "female_cyrillic": "Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана".split(),
    "male_cyrillic": "Иван Сергей Алексей Дмитрий Андрей Николай Михаил Павел".split(),
}
TITLES = "Mr Mrs Ms Miss Dr Herr Frau Monsieur Madame Señor Señora".split()
ALPHABETS = ("abcdefghijklmnopqrstuvwxyz", "абвгдежзиклмнопрстуфхцчшэюя", "αβγδεζηθικλμνξοπρστυφχψω")
_IP = r"(?:\d{1,3}\.){3}\d{1,3}(?![\d.]*\d)"
_CARD = r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?![\w-])"
#: A phone number does not run on into an entity after it.
_GROUP = rf"(?![ -](?:{_IP}|[\w.+-]+@))[ .-]?\d{{2,4}}"
_LATER_GROUP = rf"(?![ -](?:\d{{3}}-\d{{3}}-\d{{4}}(?!\w)|{_CARD})){_GROUP}"
#: Small words within names; they stay as they are.
PARTICLES = "de del della la las los le du des da das do dos di van von der den ter ten zu zum zur y".split()
_UPPER = "".join(c for c in map(chr, range(0x2000)) if c.isupper() or c.istitle())
_LOWER = "".join(c for c in map(chr, range(0x2000)) if c.islower())
_SMALL = rf"(?:(?:{'|'.join(PARTICLES)}) )*(?:d['’](?=[{_UPPER}]))?"
_JOINED = rf"[-'’][{_UPPER}][^\W\d_]*"
#: A word with its joined parts, or initials.
_NAME = rf"(?:[{_UPPER}](?:[^\W\d_]+(?:{_JOINED})*|(?:{_JOINED})+|(?:\.-?[{_UPPER}])*\.|(?= [{_UPPER}])))"
#: Scripts without case do not show where a name ends; there it has two words at most.
_CASELESS = rf"[^\W\d_{_LOWER}{_UPPER}][^\W\d_]+"
PATTERNS = {
    "secret": r"(?i:\b(?:token|api_?key|secret|password|passwd)\b\s*[:=]\s*[\"'])(?P<secret>[^\"'\s]{8,})(?=[\"'])",
    "email": r"(?<![\w.+-])(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    "ip": r"(?<![\d.])(?P<ip>(?:\d{1,3}\.){3}\d{1,3})(?![\d.]*\d)",
    "phone": rf"(?<![\w+])(?P<phone>\+\d{{1,3}}[ .-]?(?:\(\d{{1,4}}\)[ .-]?)?\d{{2,4}}{_GROUP}(?:{_LATER_GROUP}){{0,2}}|\(\d{{3}}\) ?\d{{3}}-\d{{4}}|\d{{3}}-\d{{3}}-\d{{4}})(?!\w)",
    "card": r"(?<![\w.-])(?P<card>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?![\w-])",
    "person": rf"\b(?:(?:{'|'.join(TITLES)})\.? |(?={'|'.join(x for names in GIVEN.values() for x in names)}\b))(?P<person>{_SMALL}(?:{_NAME}|{_CASELESS})(?: {_SMALL}{_NAME})*(?: {_CASELESS})?)",
}
FINDER = re.compile("|".join(PATTERNS.values()))
NAMELESS_FINDER = re.compile("|".join(p for kind, p in PATTERNS.items() if kind != "person"))
#: "Lee-Smith" has two parts, "O'Brien" one.
NAME_PART = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)*")
#: Every entity but a person holds one of these characters or stands beside one.
SIGNS = re.compile(r"[\d@\"']")
#: Every person stands beside one of these, or begins with it.
NAME_SIGNS = [*TITLES, *(name for names in GIVEN.values() for name in names)]
GENDERS = {name.lower(): kind for kind, names in GIVEN.items() for name in names}


def entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """start, end, kind and plain form of each entity part, in order."""
    if any(name in text for name in NAME_SIGNS):
        finder = FINDER
    elif SIGNS.search(text):
        finder = NAMELESS_FINDER
    else:
        return
    for m in finder.finditer(text):
        kind = m.lastgroup or ""
        start, end = m.span(kind)
        if kind == "person":
            for part in NAME_PART.finditer(text, start, end):
                plain = part[0].lower().replace("’", "'")
                if part[0] not in PARTICLES:
                    yield *part.span(), "given" if plain in GENDERS else "initial" if len(plain) == 1 else "surname", plain
        else:
            value = m[kind]
            yield start, end, kind, re.sub(r"\D", "", value) if kind in ("phone", "card") else value.lower()


def _luhn(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


@lru_cache
def successors(members: tuple[str, ...], key: bytes) -> dict[str, str]:
    """Each member's successor in a circle ordered by the key: no two share one, and none is its own."""
    circle = sorted(members, key=lambda x: hmac.digest(key, x.encode(), "sha512"))
    return dict(zip(circle, circle[1:] + circle[:1], strict=True))


def surrogate(kind: str, plain: str, key: bytes, turn: int) -> str:
    """The replacement of an entity's plain form, of the same length but for given names, IP addresses and forms drawn again often."""
    if kind == "given":
        return successors(tuple(x.lower() for x in GIVEN[GENDERS[plain]]), key)[plain]
    if kind == "initial":
        return successors(tuple(next((a for a in ALPHABETS if plain in a), ALPHABETS[0] + plain)), key)[plain]
    if turn >= 8 and kind != "ip":  # short forms may be used up
        plain = plain[0] * (turn // 8) + plain if kind == "email" else plain + plain[-1] * (turn // 8)
    seed = b"".join(hmac.digest(key, f"{kind}|{turn}|{i}|{plain}".encode(), "sha512") for i in range(1 + len(plain) // 48))
    draws = iter(seed)
    if kind == "ip":
        return ".".join(str(1 + next(draws) % 254) for _ in range(4))
    is_hex = kind == "secret" and re.fullmatch(r"[0-9a-f]+", plain)
    out = []
    keep_from = plain.rfind(".") if kind == "email" else len(plain)
    for i, c in enumerate(plain):
        letters = next((a for a in ALPHABETS if c in a), ALPHABETS[0] if c.isalpha() else "")
        pick = next(draws)
        if i >= keep_from or (kind == "phone" and i == 0):
            out.append(c)
        elif is_hex:
            out.append("0123456789abcdef"[pick % 16])
        elif c.isdigit():
            out.append(str(pick % 10))
        else:
            out.append(letters[pick % len(letters)] if letters else c)
    if kind == "card" and _luhn(plain) == 0:
        out[-1] = next(d for d in "0123456789" if _luhn("".join(out[:-1]) + d) == 0)
    return "".join(out)


def dressed(plain: str, original: str, kind: str) -> str:
    """A surrogate in the original's case and with its separators."""
    if kind in ("phone", "card"):
        digits = iter(plain)
        return re.sub(r"\d", lambda _: next(digits), original) + "".join(digits)
    if original.isupper():
        return plain.upper()
    if kind != "given" and len(plain) == len(original):
        return "".join(o if o == "’" else p.upper() if o.isupper() else p for p, o in zip(plain, original, strict=True))
    if kind in ("given", "surname"):
        return plain.capitalize()
    return plain


def find_entities(docs: DataFrame, row: str) -> DataFrame:
    """Distinct entities of each row: row, kind, plain."""

    def make(batch: pa.RecordBatch) -> dict:
        found = [(r, kind, plain) for r, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True) for kind, plain in {e[2:] for e in entities(text or "")}]
        return {name: pa.array([x[i] for x in found], t) for i, (name, t) in enumerate([("row", pa.int64()), ("kind", pa.string()), ("plain", pa.string())])}

    return map_texts(docs.select(F.col(row).alias("row"), "text"), "text", "row bigint, kind string, plain string", make)


def settle_conflicts(mentions: DataFrame, key: bytes) -> DataFrame:
    """Entities that had to draw again: kind, plain, turn."""

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pydict()
            drawn = [surrogate(*x[:2], key, x[2]) for x in zip(rows["kind"], rows["plain"], rows["turn"], strict=True)]
            yield pa.RecordBatch.from_pydict(rows | {"drawn": drawn}, schema=pa.schema([("kind", pa.string()), ("plain", pa.string()), ("turn", pa.int64()), ("drawn", pa.string())]))

    schema = "kind string, plain string, turn bigint, drawn string"
    # given names and initials change places within their list, so they never conflict
    known = mentions.where("kind not in ('given', 'initial')").select("kind", "plain").distinct()
    current = saved(known.withColumn("turn", F.lit(0).cast("bigint")).mapInArrow(draw, schema))
    while True:
        owners = current.groupBy("kind", "drawn").agg(F.min(F.struct("turn", "plain")).alias("owner"), F.count(F.lit(1)).alias("n"))
        doubles = current.join(owners.where("n > 1"), ["kind", "drawn"]).where("plain != owner.plain").select("kind", "plain")
        originals = current.select("kind", F.col("plain").alias("drawn"))
        lost = saved(doubles.union(current.join(originals, ["kind", "drawn"], "left_semi").select("kind", "plain")).distinct())
        if lost.isEmpty():
            return current.where("turn > 0").select("kind", "plain", "turn")
        again = current.join(lost, ["kind", "plain"]).select("kind", "plain", (F.col("turn") + 1).alias("turn"))
        current = saved(current.join(lost, ["kind", "plain"], "left_anti").select("kind", "plain", "turn", "drawn").union(again.mapInArrow(draw, schema)))


def replace_entities(docs: DataFrame, key: bytes) -> DataFrame:
    """docs, with all its columns, surrogates in `text`, and the number of replaced entities in a last column n_replaced (n_replaced_ if docs has one)."""
    counted = unused(docs, "n_replaced")
    docs, row = numbered(docs)
    mentions = saved(find_entities(docs, row))
    turns = (
        mentions.join(saved(settle_conflicts(mentions, key)), ["kind", "plain"])
        .groupBy(F.col("row").alias(row))
        .agg(F.collect_list(F.struct("kind", "plain", "turn")).alias("turns"))
    )
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("others")
    rows = docs.join(saved(turns), row, "left").select(others, "text", "turns")

    def make(batch: pa.RecordBatch) -> dict:
        texts, counts = [], []
        for text, redrawn in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            turn = {(t["kind"], t["plain"]): t["turn"] for t in redrawn or ()}
            parts, at, n = [], 0, 0
            for start, end, kind, plain in entities(text or ""):
                parts += [text[at:start], dressed(surrogate(kind, plain, key, turn.get((kind, plain), 0)), text[start:end], kind)]
                at, n = end, n + 1
            texts.append(text if not n else "".join(parts) + text[at:])
            counts.append(n)
        return {"others": batch.column(0), "text": pa.array(texts, pa.string()), "n_replaced": pa.array(counts, pa.int64())}

    schema = f"others {rows.schema['others'].dataType.simpleString()}, text string, n_replaced bigint"
    changed = map_texts(rows, "text", schema, make)
    return changed.select(*[F.col("text") if c == "text" else F.col(f"others.`{c}`") for c in docs.columns if c != row], F.col("n_replaced").alias(counted))


def surrogate_report(spark, location: str, key: bytes = b"change this key for each corpus") -> DataFrame:
    """All documents with surrogates for personal data."""
    docs = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text")
    return replace_entities(docs, key)
