"""Facts read from infoboxes, with hand-written expected rows on invented markup."""

import time

from tessera.functions.infobox import infobox_facts, infoboxes


def test_facts_by_hand(spark):
    cases = {
        "{{Infobox river | name = Aire |length=[[Mile|92 mi]]\n| mouth = {{coord|1|2}} }}": [
            (1, "Infobox river", "name", "Aire"), (1, "Infobox river", "length", "[[Mile|92 mi]]"), (1, "Infobox river", "mouth", "{{coord|1|2}}")],
        # repeated names, values with '=', empty names and values, parameters without '='
        "{{ INFOBOX x|a=1|a=2|a= |b=c=d|=5|six| }}": [(1, "INFOBOX x", "a", "2"), (1, "INFOBOX x", "b", "c=d")],
        # an infobox inside another template and one inside a value
        "{{box|q=1|{{infobox a|k={{infobox b|m=2}}}}}}": [(1, "infobox a", "k", "{{infobox b|m=2}}"), (2, "infobox b", "m", "2")],
        "{{Infobox a|k=[[open|v=1}} ]] {{Infobox b|x=1": [(1, "Infobox a", "k", "[[open"), (1, "Infobox a", "v", "1")],
        "}} ]] {{Infobox a|k=]]|v=[[x}}": [(1, "Infobox a", "k", "]]"), (1, "Infobox a", "v", "[[x")],
        "{{Infobox a<!-- |k=1 -->|n<!--\n-->ame= 2　}}": [(1, "Infobox a", "name", "2")],
        "{{Infobox a}} {{cite|infobox=1}} {{infobox b|x=1}}": [(2, "infobox b", "x", "1")],
        "[[{{Infobox a|k=1]]}}": [(1, "Infobox a", "k", "1]]")],
        "": [],
    }
    rows = spark.createDataFrame([*((t,) for t in cases), (None,)], "text string")
    found = {r[0]: [tuple(f) for f in r[1]] for r in rows.select("text", infoboxes(rows.text)).collect()}
    assert found == cases | {None: []}


def test_long_unclosed_markup_takes_time_in_proportion():
    start = time.time()
    assert infobox_facts("{{[[" * 300_000 + "{{infobox a|k=1}}" + "|=" * 300_000) == [(1, "infobox a", "k", "1")]
    assert time.time() - start < 20
