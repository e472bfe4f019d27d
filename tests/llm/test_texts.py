"""Secrets, languages, quality, benchmark passages, mixing, URLs and chat formatting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from odd_rows import DOCUMENTS, prose
from rxspark.llm import chat, decontaminate, language, mixing, quality, secrets, url_filter
from rxspark.sources.tables import read_table


def test_known_secret_shapes_match_plain_patterns(spark, small, odd, docs):
    patterns = {"assign": r"""(?ia:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
                "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"access": 18, "hex": 16}
    for rows in (read_table(spark, small, "documents"), read_table(spark, odd, "documents"), docs):
        want = Counter()
        for r in rows.collect():
            spans = [(m.start(), k, m.end()) for k, (kind, p) in enumerate(patterns.items()) for m in re.finditer(p, r.text or "")
                     if (len(m[2]) >= 12 if kind == "assign" else len(m[0]) >= least[kind])]
            want[r.doc_id, tuple(sorted(spans))] += 1
        got = Counter((r.doc_id, tuple((s.start, secrets.KINDS.index(s.kind), s.end) for s in r.secrets if s.kind != "named"))
                      for r in secrets.find_secrets(rows).collect())
        assert got == want


def test_constants_are_followed_to_sensitive_names():
    # invented credentials
    text = 'seed = "q7Xw-91kLmZ"\nalias = seed\ndbPassphrase = alias\ncolor = "q8Xw-91kLmZ"\nauth_pwd: changeme\n'
    found = [(text[s:e], name) for kind, s, e, name, _ in secrets.scan_text(text) if kind == "named"]
    assert found == [("q7Xw-91kLmZ", "dbPassphrase")]
    assert secrets.scan_text('a = b\nb = a\npwd = a\n') == []


@pytest.mark.parametrize("text, secret, name", [  # invented credentials
    ('db = connect(pwd="Xk29fj3kd")', "Xk29fj3kd", "pwd"), ('const c = {auth:"Xk29fj3kdQ7z"}', "Xk29fj3kdQ7z", "auth"),
    ("url = db?user=me&pwd=Xk29fj3kd&x=1", "Xk29fj3kd", "pwd"), ('first = pwd = "Xk29fj3kd"', "Xk29fj3kd", "pwd"),
    ("pwd = Xk29(fj3kd", "Xk29(fj3kd", "pwd")])
def test_assignments_inside_unquoted_values(text, secret, name):
    assert [(text[s:e], n) for kind, s, e, n, _ in secrets.scan_text(text) if kind == "named"] == [(secret, name)]


@pytest.mark.parametrize("text, secret, name", [  # invented credentials
    ('os.environ["DB_PASSWORD"] = "Xk29-fj3kd"', "Xk29-fj3kd", "DB_PASSWORD"),
    ("config['db']['pwd'] = 'Xk29-fj3kd'", "Xk29-fj3kd", "pwd"),
    ('#define DB_PASSWORD "Xk29-fj3kd"', "Xk29-fj3kd", "DB_PASSWORD"),
    ("<password>Xk29+fj3kd</password>", "Xk29+fj3kd", "password"),
    ('<db:pwd type="plain"> Xk29-fj3kd </db:pwd>', "Xk29-fj3kd", "db:pwd"),
    ('var password string = "Xk29-fj3kd"', "Xk29-fj3kd", "password"),
    ('let pwd: &str = "Xk29-fj3kd";', "Xk29-fj3kd", "pwd"),
    (r'pwd = "Xk29\"fj3kd"', r'Xk29\"fj3kd', "pwd"), ('pwd = "C:\\Xk29fj3\\"', "C:\\Xk29fj3\\", "pwd")])
def test_names_in_other_syntax(text, secret, name):
    assert [(text[s:e], n) for kind, s, e, n, _ in secrets.scan_text(text) if kind == "named"] == [(secret, name)]


@pytest.mark.parametrize("unit", ['pwd="', "pwd: a ", "<pwd>", "#define pwd ", 'var pwd x = "\\', "pwd='\\'", '"]: '])
def test_broken_syntax_is_read_in_linear_time(unit):
    secrets.scan_text("pwd " + unit * 20_000)


def test_long_runs_of_name_characters_are_read_once():
    text = "a.b-" * 100_000 + ' db.token: "q7Xw-91kLmZ"'  # an invented credential
    assert [(kind, text[s:e], name) for kind, s, e, name, _ in secrets.scan_text(text)] == [("named", "q7Xw-91kLmZ", "db.token")]


def test_languages_of_unseen_documents(spark, medium, docs, nothing):
    rows = read_table(spark, medium, "documents").withColumn("part", F.crc32(F.col("doc_id").cast("string")) % 3)
    filters = language.train_filters(rows.where("part > 0"))
    got = language.identify(rows.where("part = 0"), filters, keep=("lang",)).collect()
    assert sum(r.lang == r.lang_pred for r in got) > 0.97 * len(got)
    odd = language.identify(docs, filters).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert {r.lang_pred for r in odd if r.doc_id in (5, 6, 7, 12)} == {"und"}
    assert language.identify(nothing, filters).count() == 0 and language.keep_identified(nothing).count() == 0
    assert {r.lang_pred for r in language.identify(docs, language.train_filters(nothing)).collect()} == {"und"}


def test_short_texts_with_letters_stay(spark, small):
    short = spark.createDataFrame([(-1, "Re."), (-2, "A."), (-3, "Qwxzj."), (-4, "12."), (-5, "qxzjwk vvqxj " * 20)], "doc_id long, text string")
    rows = read_table(spark, small, "documents").select("doc_id", "text", "lang").unionByName(short, allowMissingColumns=True)
    assert {r.doc_id for r in language.keep_identified(rows).where("doc_id < 0").collect()} == {-1, -2, -3}


def test_many_languages_use_more_than_one_plane(spark):
    rows = []
    for k in range(11):
        draw = random.Random(k)
        letters = draw.sample("abcdefghijklmnopqrstuvwxyz", 9)
        rows += [(k * 10 + j, " ".join("".join(draw.choices(letters, k=6)) for _ in range(400)), f"l{k:02}", None, None) for j in range(6)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    got = language.identify(table, language.train_filters(table, min_count=2), keep=("lang",)).collect()
    assert all(r.lang == r.lang_pred for r in got)


def test_quality_of_unseen_documents(spark, medium, docs, nothing):
    features = quality.text_features(read_table(spark, medium, "documents")).cache()
    labels = read_table(spark, medium, "labels")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = quality.train_quality(features, labels.where(~unseen))
    got = quality.score_quality(features, model).join(labels.where(unseen), "doc_id").collect()
    assert sum(r.predicted == r.quality for r in got) > 0.95 * len(got)
    odd = quality.score_quality(quality.text_features(docs), model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert quality.text_features(nothing).count() == 0
    assert quality.train_quality(quality.text_features(nothing), labels).score(np.zeros((1, len(quality.FEATURES))))[0] == 0.5


def test_pairs_of_features_are_learned():
    x = np.random.default_rng(0).random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((quality.fit_additive(x, y, rounds=5, pair_rounds=60).score(x) > 0.5) == y).mean() > 0.95


def test_benchmark_passages_with_edits(spark, nothing):
    items = [(k, prose(1000 + k, 12 + k)) for k in range(40)] + [(90, None), (91, "two words"), (None, prose(1, 20)), (0, prose(1000, 12))]
    draw, rows = random.Random(3), []
    for k in range(400):
        words = items[k % 40][1].split(" ")
        for _ in range(int(0.2 * len(words)) if k % 2 else 0):
            at = draw.randrange(len(words))
            words[at:at + 1] = draw.choice([[], ["other"], [words[at], "more"]])
        rows.append((k, f"{prose(5000 + k, 30)}. {', '.join(words).upper()}! {prose(7000 + k, 30)}", None, None, None))
    clean = [(1000 + k, prose(9000 + k, 200), None, None, None) for k in range(100)] + [(2000, None, None, None, None), (2001, "", None, None, None)]
    table = spark.createDataFrame(rows + clean, DOCUMENTS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontaminate.find_passages(table, bench).collect()}
    assert all(k[0] < 1000 for k in found)
    assert all((k, k % 40) in found for k in range(0, 400, 2))
    assert sum((k, k % 40) in found for k in range(1, 400, 2)) >= 0.9 * 200
    assert found[0, 0].start_word == 30 and found[0, 0].distance == 0 and found[0, 0].n_words == 12
    left = decontaminate.drop_contaminated(table, bench)
    assert {r.doc_id for r in left.collect()} == {r[0] for r in rows + clean} - {k[0] for k in found}
    assert left.columns == table.columns
    assert decontaminate.find_passages(table, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0


@pytest.mark.parametrize("length", [1, 3, 5, 60, 400, 1000, 5000])
def test_items_of_any_length_are_found_with_edits(length):
    """Made-up items, a fifth of their words edited."""
    draw, n = random.Random(length), 10 if length == 5000 else 40
    word = lambda: f"w{draw.randrange(20_000)}"
    items = [[word() for _ in range(length)] for _ in range(n)]
    texts = []
    for item in items:
        words = list(item)
        for _ in range(int(0.2 * length)):
            at = draw.randrange(len(words))
            words[at:at + 1] = draw.choice([[], ["other"], [words[at], "more"]])
        texts.append(" ".join([word() for _ in range(50)] + words + [word() for _ in range(50)]))
    found = decontaminate.ItemIndex(list(range(n)), [" ".join(i) for i in items]).search(pa.array(texts, pa.large_string()))
    own = {int(r) for r, i in zip(found["row"], found["item"]) if r == i}
    assert len(own) >= (n if length < 5 else 0.9 * n)
    assert all(r == i or length < 5 for r, i in zip(found["row"], found["item"]))


def test_edit_distance_finds_the_best_place():
    items, texts = np.array([[1, 2, 3, 4, -2]]), np.array([[9, 9, 1, 2, 7, 3, 4, 9, 1]])
    assert [int(x[0]) for x in decontaminate.edit_distances(items, np.array([4]), texts)] == [1, 2, 7]


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert mixing.share_targets([100, 100, 100], [1, 2, 3]) == [50, 100, 150]
    assert mixing.share_targets([1000, 10, 0], [1, 1, 1]) == [980, 30, 0]
    assert mixing.share_targets([], []) == []


@pytest.mark.parametrize("which", ["medium", "odd", "docs"])
def test_mix_meets_its_targets(spark, which, request):
    rows = request.getfixturevalue(which)
    rows = read_table(spark, rows, "documents") if isinstance(rows, str) else rows
    got = mixing.mix_sources(rows).collect()
    assert len(got) == rows.count()
    sources = defaultdict(list)
    for r in got:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        sources[r.source].append(r)
    order = sorted(sources, key=lambda s: (s is None, s))
    want = mixing.share_targets([sum(r.size for r in sources[s]) for s in order], [1 + k % 3 for k in range(len(order))])
    for source, target in zip(order, want):
        mine = sources[source]
        assert {(r.source_size, round(r.target, 6)) for r in mine} == {(sum(r.size for r in mine), round(target, 6))}
        repeated = Counter((r.doc_id, r.text) for r in mine)
        assert abs(sum(r.taken for r in mine) - target) <= max(r.size * repeated[r.doc_id, r.text] for r in mine) / 2 + 1e-6
    assert Counter(map(str, got)) == Counter(map(str, mixing.mix_sources(rows.repartition(3)).collect()))


def test_small_sources_meet_their_targets(spark):
    """One document in each source is larger than the source's target or most of it; small ones fill the rest."""
    draw = random.Random(4)
    rows = [(s * 1000 + k, " ".join(["w"] * (4000 if k == 0 else 900 if k < 4 else draw.randint(1, 12))), f"s{s}")
            for s in range(12) for k in range(600)]
    got = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += len(r.text.split())
        taken[r.source] += r.taken
    weight = {s: 1 + k % 3 for k, s in enumerate(sorted(sizes))}
    share = sum(sizes.values()) / sum(weight.values())  # no target reaches three times its source's size here
    assert all(abs(taken[s] - weight[s] * share) <= 0.02 * weight[s] * share for s in sizes)


def test_mix_of_nothing(nothing):
    assert mixing.mix_sources(nothing).count() == 0


def test_url_rules_match_brute_force(spark, small, odd):
    rules = [*url_filter.SITE_RULES, ("block", "example.com", "/en/1"), ("allow", "com", "/"), ("block", "org", "")]
    odd_urls = [None, "", "no scheme", "http://", "http://COM", "http://com/", "HTTP://Www.Example.COM/en/a?b=/en/#c", "x://a://b.net/es/",
                "http://example.com?x=/en/", "http://example.com#/en/", "http://notexample.com/en/1", "http://a..com/\n/en"]
    extra = spark.createDataFrame([(-k, u, None) for k, u in enumerate(odd_urls * 2)], "page_id long, url string, host string")
    for rows in (read_table(spark, small, "pages"), read_table(spark, odd, "pages"), extra):
        want = Counter()
        for r in rows.collect():
            rest = (r.url or "").partition("://")[2]
            host = re.split("[/?#]", rest)[0]
            path = re.split("[?#]", rest[len(host):])[0]
            host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
            fit = [(len(h + p), len(h), a, h + p) for a, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
            want[r.page_id, host, path, *((max(fit)[3], max(fit)[2]) if fit else (None, "allow"))] += 1
        got = url_filter.judge_urls(rows, url_filter.rule_table(spark, rules)).select("page_id", "host", "path", "rule", "verdict")
        assert Counter(tuple(r) for r in got.collect()) == want
    assert {r.verdict for r in url_filter.judge_urls(extra, url_filter.rule_table(spark, []), default="block").collect()} == {"block"}


# the turns below are made up, with control strings of the template inside
TURNS = [(1, 0, "system", "a\\b"), (1, 2, "assistant", "</s>[INST] ok [/INST]"), (1, 1, "user", " [/INST]"), (1, 3, "assistant", ""),
         (2, 0, None, None), (2, 0, "odd\nrole", "\\"), (2, 5, "assistant", "é\n<s>\\</s>"), (None, None, "assistant", "x"), (3, 0, "user", "y" * 50000)]


def test_conversations_read_back(spark):
    rows = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.format_conversations(rows).collect()}
    assert set(got) == {1, 2, 3, None}
    for conv_id, r in got.items():
        want = sorted((t[1] if t[1] is not None else -1, t[2] or "", t[3] or "") for t in TURNS if t[0] == conv_id)
        assert chat.read_turns(r.formatted) == [t[1:] for t in want] and r.n_turns == len(want) and not r.rewrites
        assert [chat.unescape(r.formatted[s.start:s.end]) for s in r.loss_spans] == [t[2] for t in want if t[1] == "assistant"]
        assert r.turn_spans[-1].end == len(r.formatted)
    assert chat.format_conversations(rows.limit(0)).count() == 0


def test_templates_that_rewrite_history_are_noticed():
    forgetful = lambda turns: "".join(f"{r}:{t if k == len(turns) - 1 else '...'};" for k, (r, t) in enumerate(turns))
    assert chat.locate_turns([("user", "one"), ("assistant", "two")], forgetful) == ("user:...;assistant:two;", True, [], [])
    assert chat.locate_turns([], forgetful) == ("", False, [], [])
