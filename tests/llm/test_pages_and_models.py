"""Page text, archives, URL rules, surrogates and toxicity, on small made-up rows."""

import gzip
import hashlib
import random
import re
import string
import time

from pyspark.sql import functions as F

from waypost.llm import surrogates, toxicity, url_filter, warc
from waypost.llm.html_text import extract_text, page_text
from waypost.llm.work import work_folder


def test_page_layout():
    page = """<html><head><title>no</title></head><body><p hidden>no<p>One<p>two <b>bold</b> &amp; more<br>next
      <ul><li>a<li>b<ol><li>x<li>y</ol></ul><script>no()</script><div style="display: none">no</div>
      <table><tr><td>a<td>bbb<tr><td>cccc<td>d</table><pre>k  e\n p</pre></body>"""
    assert page_text(page) == "One\n\ntwo bold & more\nnext\n\n- a\n- b\n\n  1. x\n  2. y\n\na     bbb\ncccc  d\n\nk  e\n p"
    assert page_text(None) == page_text("") == page_text("<p") == ""
    assert page_text("<div>" * 5000 + "deep") == "deep"


def test_head_ends_without_its_tags():
    assert page_text("<html><head><title>T</title>\n<meta name=a><p>Hello") == "Hello"
    assert page_text("<head><style>no</style>Hello <b>you</b>") == "Hello you"


def test_formulas_drawings_and_fields():
    assert page_text("<p>If <math><semantics><mi>x</mi><mo>=</mo><mn>2</mn><annotation>no</annotation></semantics></math> then") == "If x=2 then"
    assert page_text("<svg><title>no</title><defs><text>no</text></defs><text>One</text><text>Two</text></svg>") == "One\nTwo"
    assert page_text("<textarea>\na  b\nc</textarea>") == "a  b\nc"
    assert page_text("Size <select><option>S<option selected>M<option>L</select> cm") == "Size M cm"
    assert page_text("<select><optgroup><option disabled>no<option>S</optgroup><option>L</select>") == "S"
    assert page_text("<select multiple><option>S<option>L</select>") == "S\nL"


def test_page_text_rows(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (None, None), (1, "<p>a")], "page_id bigint, html string")
    assert sorted(map(str, extract_text(pages).collect())) == ["Row(page_id=1, text='a')"] * 2 + ["Row(page_id=None, text='')"]


def test_archives_give_back_what_was_stored(spark):
    same = "é" * 600
    rows = [(1, "http://a/", same), (9, "http://b/\r\nx", same), (5, None, same), (2, "http://c/", "short"), (3, "u", "short"), (4, "v", None), (None, "w", "WARC/1.1\r\n\r\n")]
    warc.register(spark)
    folder = work_folder(spark)
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    read = spark.read.format("warc").load(folder)
    found = {r["record_id"].split(":")[2]: r for r in read.collect()}
    assert {k for k, r in found.items() if r["record_type"] == "revisit"} == {"1", "5"}
    assert all(found[k]["refers_to"] == found["9"]["record_id"] for k in ("1", "5"))
    for page_id, _, html in rows:
        r = found["" if page_id is None else str(page_id)]
        payload = (html or "").encode()
        assert (r["payload_length"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert r["payload"] == (None if r["record_type"] == "revisit" else payload)
    only = read.where("record_type = 'revisit'").select("record_id", "payload")
    assert only.count() == 2


def test_url_rules(spark):
    cases = {
        "http://WWW.Example.com/en/1": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/?q": ("m.example.com", "/en/", "example.com/en/", "block"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://b.net/fr/x#y": ("b.net", "/fr/x", "net/fr/", "block"),
        "http://a.com": ("a.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    many = [f"http://m{i}.shop.net/fr/promo/{i}" for i in range(30)] + [f"http://n{i}.com/about/{i}" for i in range(30)]
    table = [(i, u) for i, u in enumerate([*cases, *many, "http://x.shop.org/promo/1", "http://y.org/about/2"])]
    rows = url_filter.judge_urls(spark.createDataFrame(table, "page_id int, url string")).collect()
    assert len(rows) == len(table)
    found = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}
    assert {u: found[u] for u in cases} == cases
    assert found["http://x.shop.org/promo/1"][2:] == (None, "block") and found["http://y.org/about/2"][2:] == (None, "allow")


def test_mined_url_rules_do_not_carry_curated_ones_to_other_hosts(spark):
    blocked = [f"http://m{i}x.example.com/en/{i}" for i in range(60)]
    bad = [f"http://casino.example.com/en/{i}" for i in range(20)]
    good = [f"http://www.example.com/en/news/{i}" for i in range(40)]
    asked = {"http://a.org/en/5": "allow", "http://b.net/en/": "allow", "http://casino.org/de/x": "block", "http://c.org/en/news/1": "allow"}
    table = spark.createDataFrame(list(enumerate([*blocked, *bad, *good, *asked])), "page_id int, url string")
    found = {r["url"]: r["verdict"] for r in url_filter.judge_urls(table, confidence=0.9).where("rule is null").collect()}
    assert found == asked


def test_rules_covered_by_shorter_ones_go(spark):
    rules = [("a", "block", 0.9), ("a b", "block", 0.9), ("a c", "block", 0.95), ("a b c", "block", 0.9), ("a b", "allow", 0.85), ("b", "allow", 0.8)]
    table = spark.createDataFrame([(t.split(), v, c, 0.1) for t, v, c in rules], "tokens array<string>, verdict string, confidence double, support double")
    left = {(" ".join(r["tokens"]), r["verdict"]) for r in url_filter.needed_rules(table).collect()}
    assert left == {("a", "block"), ("a c", "block"), ("a b", "allow"), ("b", "allow")}


def test_compressed_archives(spark, tmp_path):
    warc.register(spark)
    pages = spark.createDataFrame([(i, f"http://a/{i}", "é\n" * i) for i in range(9)], "page_id bigint, url string, html string")
    plain, packed = tmp_path / "plain", tmp_path / "packed"
    warc.page_records(pages).coalesce(1).write.format("warc").mode("append").save(str(plain))
    packed.mkdir()
    (archive,) = plain.glob("*.warc")
    records = re.split(rb"(?=WARC/1\.1\r\n)", archive.read_bytes())[1:]
    # each record is compressed on its own, as crawlers write them
    (packed / "crawl.warc.gz").write_bytes(b"".join(gzip.compress(r) for r in records))
    read = lambda folder: spark.read.format("warc").load(str(folder))
    assert len(records) == 9 and sorted(read(packed).collect()) == sorted(read(plain).collect())
    assert read(packed).where("target_uri = 'http://a/7'").select("payload_length").collect() == [(21,)]


def test_surrogates_keep_kind_and_identity(spark):
    # made-up personal data
    text = 'Mrs Smith (anna.lee@mail.example.com, +1 (234) 555-0199) met Anna Smith. token = "0123456789abcdef0123" 10.20.30.40'
    table = spark.createDataFrame([(1, text), (2, "ANNA.LEE@MAIL.EXAMPLE.COM and +1 234 555 0199"), (3, None), (4, "no data")], "doc_id int, text string")
    rows = {r["doc_id"]: r for r in surrogates.replace_entities(table, b"key").collect()}
    before, after = list(surrogates.entities(text)), list(surrogates.entities(rows[1]["text"]))
    assert [e[2] for e in before] == [e[2] for e in after] and len(before) == 7
    assert not {e[3] for e in before} & {e[3] for e in after}
    assert after[0][3] == after[4][3]
    other = [e[3] for e in surrogates.entities(rows[2]["text"])]
    assert other == [after[1][3], after[2][3]] and rows[2]["text"].split("@")[0].isupper()
    assert rows[3]["text"] is None and rows[4]["text"] == "no data" and rows[4]["n_replaced"] == 0


def test_given_names_change_places():
    for names in surrogates.GIVEN.values():
        for key in (b"a", b"b", b"c"):
            drawn = [surrogates.surrogate("given", n.lower(), key, 0) for n in names]
            assert len(set(drawn)) == len(names) and all(d != n.lower() for d, n in zip(drawn, names, strict=True))


def test_names_of_many_parts():
    # made-up persons
    cases = {
        "Anna Maria Smith slept": ["anna", "maria", "smith"],
        "Anna Lee-Smith's": ["anna", "lee", "smith"],
        "John F. Kennedy.": ["john", "f", "kennedy"],
        "Dr J.R. O’Brien, Paul": ["j", "r", "o'brien", "paul"],
        "Juan de la Cruz": ["juan", "cruz"],
        "Herr von Berg": ["berg"],
        "Анна Иванова пошла домой": ["анна", "иванова"],
    }
    assert {t: [e[3] for e in surrogates.entities(t)] for t in cases} == cases


def test_neighbouring_entities():
    # made-up numbers
    phone = "+1 (826) 555-4081"
    for other in ("190.137.223.204", "12.lee@mail.example.com", "234-555-0199", "4111 1111 1111 1111", "+1 234 555 0199"):
        text = f"{phone} {other}"
        assert [text[a:b] for a, b, *_ in surrogates.entities(text)] == [phone, other]


def test_surrogates_stay_distinct(spark):
    names = [f"+{a} {b}" for a in range(1, 4) for b in range(100, 400)]
    mentions = spark.createDataFrame([(i, "phone", "".join(filter(str.isdigit, n))) for i, n in enumerate(names)], "row bigint, kind string, plain string")
    turns = {r["plain"]: r["turn"] for r in surrogates.settle_conflicts(mentions.where("row % 9 = 0"), b"key").collect()}
    used = [m["plain"] for m in mentions.where("row % 9 = 0").collect()]
    drawn = {surrogates.surrogate("phone", p, b"key", turns.get(p, 0)) for p in used}
    assert len(drawn) == len(used) and not drawn & set(used) and turns


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(3)
    plain = ["".join(rng.choices("aeiklmnorst", k=rng.randint(2, 9))) for _ in range(500)]
    rows, labels = [], []
    for i in range(900):
        words, toxic = rng.choices(plain, k=rng.randint(5, 80)), int(i % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["idiot", "Zorgwicht", "zorgling", "zorgeln"]))
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    rows += [(1000, None), (1001, ""), (None, "text"), (1001, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(4)
    table = spark.createDataFrame([*labels, (5, None), (9999, 1)], "doc_id bigint, toxic int")
    model = toxicity.fit_toxicity(docs, table, toxicity.ToxicitySettings(trees=10))
    scored = toxicity.score_toxicity(docs, model)
    assert scored.count() == len(rows) and scored.where("score is null or score < 0 or score > 1").isEmpty()
    judged = scored.join(table.dropna(), "doc_id").where(toxicity.is_held_out(F.col("doc_id")))
    right = judged.where((F.col("score") >= 0.7) == (F.col("toxic") == 1)).count()
    assert right >= 0.97 * judged.count()
    assert toxicity.drop_toxic(docs, table.limit(0)).count() == len(rows)


def test_time_grows_in_step_with_runs_of_letters():
    def seconds(n):
        text = "a" * n + " 1 " + "é.b-" * (n // 4)
        before = time.perf_counter()
        assert not list(surrogates.entities(text))
        return time.perf_counter() - before

    # eight times the length takes eight times as long, or 64 times if each letter starts a search of its own
    assert min(seconds(1_000_000) for _ in range(3)) < 24 * min(seconds(125_000) for _ in range(3))


def test_short_addresses_do_not_run_out(spark):
    # made-up addresses: 676 of this form exist, and none in use may be a surrogate
    used = [f"{a}@{b}.co" for a in string.ascii_lowercase for b in string.ascii_lowercase][:600]
    rows = surrogates.replace_entities(spark.createDataFrame([(m, 7) for m in used], "text string, N_replaced int"), b"key").collect()
    drawn = [r["text"] for r in rows]
    assert len(set(drawn)) == 600 and not set(drawn) & set(used)
    assert all(surrogates.FINDER.fullmatch(m) for m in drawn)
    assert {(r["N_replaced"], r["n_replaced_"]) for r in rows} == {(7, 1)}
