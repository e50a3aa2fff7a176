"""Phrases, conversations, web pages and the context tree against plain Python versions.

All texts, turns and pages are made up for these tests.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from streamfold.llm import collocations, conversations, language_model, pages, quality_rules

WORDS = "der hund bellt laut New York city the a of Ünder x1 -".split()
ODD = [None, "", " \t\n", "a", "...", "a b. c, a b\ta  b", "A\x0bB\x0cA\rB", "x " * 9000, "x" * 30_000, "é é é é"]


def chatter(seed: int, count: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choices([" ", "  ", "\t", ". ", "\n"], [20, 1, 1, 3, 1])[0] for _ in range(count))


def plain_collocations(rows, least, most, covered):
    counts, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    out = []
    for lang, f in counts.items():
        found = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        longer = Counter()
        for p, n in found.items():
            for part in (p[:2], p[1:]) if len(p) == 3 else ():
                longer[part] = max(longer[part], n)
        ranked = []
        for p, a in found.items():
            if 100 * longer[p] >= covered * a:
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, k, p.decode(), -a, left, right, total[lang], -s) for k, (s, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    copies = chatter(7, 300)
    texts = [*ODD, *(chatter(k, 150) for k in range(40)), *[copies] * 30]
    rows = [(text, ["de", "en", None][k % 3]) for k, text in enumerate(texts)]
    docs = spark.createDataFrame([(*row, 1, "c") for row in rows], "text string, lang string, n int, chunk string").repartition(5)
    for limits in ((10, 2000, 50), (3, 5, 80)):
        assert sorted(map(tuple, collocations.collocations(docs, *limits).collect())) == plain_collocations(rows, *limits)
    assert collocations.collocations(docs.limit(0)).count() == 0


def cheapest(turns):
    """Search all edits: (cost, audit, repaired turns)."""
    follows = {"": {"s": "S", "u": "U"}, "S": {"u": "U"}, "U": {"a": "A"}, "A": {"u": "U"}}
    full = {"u": "user", "a": "assistant"}

    def put(best, state, found):
        if state not in best or found[:2] < best[state][:2]:
            best[state] = found
            for role, then in follows[state].items():  # turns inserted next
                if role in full:
                    put(best, then, (found[0] + 5, found[1] + "I", (*found[2], (full[role], ""))))

    best = {}
    put(best, "", (0, "", ()))
    for role, text, fault in turns:
        now = {}
        for state, (cost, audit, kept) in best.items():
            put(now, state, (cost + 2, audit + "D", kept))
            if fault in ("blank", "duplicate"):
                continue
            extra = 5 if fault == "truncated" else 0
            for letter, then in follows[state].items():
                if role[:1] == letter:
                    put(now, then, (cost + extra, audit + "K", (*kept, (role, text))))
                elif letter in full:
                    put(now, then, (cost + extra + 1, audit + "R", (*kept, (full[letter], text))))
        best = now
    return min(best[state] for state in ("", "A") if state in best)


def test_repairs_are_the_cheapest(spark):
    pick = random.Random(3)
    rows = []
    for conversation in range(150):
        for turn in range(pick.choice([1, 2, 3, 5, 8, 13])):
            role = pick.choices(["system", "user", "assistant", "tool", "", None], [1, 5, 5, 1, 1, 1])[0]
            rows.append((conversation, pick.choice([turn, turn, turn, None, 2]), role, pick.choice(["Yes.", "No!", "cut of", "", None, f"What {turn}? \n", "a\nb."])))
    rows += [(900, k, ("user", "assistant")[k % 2], f"{k}.") for k in range(3000)]  # longer than a batch of blocks
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    got = {r.conv_id: r for r in conversations.repair_report(table, table.select("conv_id").union(spark.sql("select 901L"))).collect()}
    grouped = defaultdict(list)
    for conversation, turn, role, text in rows:
        grouped[conversation].append((turn is not None, turn or 0, role or "", text or ""))
    for conversation, turns in grouped.items():
        seen, marked = set(), []
        for _, _, role, text in sorted(turns):
            shown = text.strip(" \n")
            fault = "blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated"
            seen.add((role, text))
            marked.append((role, text, fault))
        cost, audit, kept = cheapest(marked)
        r = got.pop(conversation)
        assert (r.cost, r.audit) == (cost, audit)
        assert r.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, kept)).encode()).hexdigest()
        assert [r.blank, r.duplicate, r.truncated] == [sum(f == name for *_, f in marked) for name in ("blank", "duplicate", "truncated")]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(marked, marked[1:]))
    assert got.keys() == {901} and got[901].audit == "" and got[901].cost == got[901].gaps == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("plain &lt;text&gt; &amp;c", "plain <text> &c"),
    ("<nav>Menu</nav><article class='post has-comments'><header><h1>T&eacute;  x</h1></header><p><b>One<p>two<br>three<script>a='</p>'</script></article><p>Else", "Té x One two three"),
    ("<body><div class='cookie-notice'>OK?</div><div>Text <i>in</i>line</div><form>Name</form><footer>(c)</footer>", "Text inline"),
    ("<main><p>Kept<div id=comments><article class=comment>Nice</article></div></main>", "Kept"),
    ("<article>a < b <!-- no --> c<aside>x</aside> d <p title='>'>e</article", "a < b c d e"),
    ("<ul><li>one<li>two</ul><style>p", "one two"),
])
def test_main_text(html, text):
    assert pages.main_text(html or "", set()) == text


def test_branches_alike_on_a_site_go(spark):
    page = "<div class=x{}><p>Read our other stories</p></div><div class=y><p>Story {} is new.</p></div>"
    rows = [(k, f"https://Site.example/{k}", page.format(1, k)) for k in range(30)]
    rows += [(100 + k, f"http://small.example:80/{k}", page.format(1, k)) for k in range(3)] + [(200, None, page.format(1, 9)), (201, "x", None)]
    table = spark.createDataFrame([(*row, "h", 0) for row in rows], "page_id long, url string, html string, host string, share int")
    got = {r.page_id: r.text for r in pages.extract(table).collect()}
    assert got[3] == "Story 3 is new." and got[101] == "Read our other stories Story 1 is new." and got[201] == ""
    assert got[200].startswith("Read") and len(got) == len(rows)
    assert pages.extract(table.limit(0)).count() == 0


def plain_model(training):
    """Context-tree weighting with a dictionary entry for each decision after each context."""
    depth, counts, longer = language_model.DEPTH, Counter(), defaultdict(set)

    def decisions(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        data = b"\n" * depth + ("".join(w + " " for w in words) + "\n").encode()
        for at in range(depth, len(data)):
            for bit in range(8):
                yield [data[at - d : at] for d in range(depth + 1)], 1 << bit | data[at] >> (8 - bit), data[at] >> (7 - bit) & 1

    for text in training:
        for contexts, before, one in decisions(text):
            for context in contexts:
                counts[context, before, one] += 1
                if context:
                    longer[context[1:], before].add(context)
    weights = {}

    def weigh(context, before):
        if (context, before) not in weights:
            zeros, ones = counts[context, before, 0], counts[context, before, 1]
            own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.log(math.pi) - math.lgamma(zeros + ones + 1)
            rest = sum(weigh(child, before)[0] for child in longer[context, before]) if len(context) < depth else own
            most = max(own, rest)
            both = most + math.log(math.exp(own - most) + math.exp(rest - most)) - math.log(2)
            weights[context, before] = (both, math.exp(own - math.log(2) - both)) if len(context) < depth else (own, 1)
        return weights[context, before]

    def score(text):
        total = 0.0
        for contexts, before, one in decisions(text):
            chance = None
            for context in reversed(contexts):
                seen = [counts[context, before, bit] for bit in (0, 1)]
                own = (seen[one] + 0.5) / (sum(seen) + 1)
                if chance is not None:
                    share = weigh(context, before)[1]
                    chance = share * own + (1 - share) * chance
                elif sum(seen) or not context:
                    chance = own
            total += math.log10(chance)
        return total

    return score


def test_language_model_equals_a_plain_context_tree(spark):
    texts = [None, "", "é", *(chatter(k, 25) for k in range(12))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    plain = plain_model(texts[::2])
    for r in language_model.score(docs, docs.where("doc_id % 2 = 0")).collect():
        assert r.score == pytest.approx(plain(texts[r.doc_id]), abs=1e-3)


def test_invented_words_with_one_stop_word_are_rejected(spark):
    invented = " ".join(f"kalo{k}mi" for k in range(200))
    docs = spark.createDataFrame([(1, f"{invented} de"), (2, invented.replace("1mi", "1mi de la"))], "doc_id long, text string")
    assert {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()} == {1: False, 2: True}
