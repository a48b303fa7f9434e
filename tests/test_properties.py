"""Properties over generated records: decoding undoes encoding, and the post table does not
depend on how messages are split into batches or replayed.  All records are made up."""

import json

from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from forumlens.operators import messages as msg
from forumlens.operators import submissions as sub
from forumlens.operators.common import latest_by
from forumlens.schemas import MESSAGE_SCHEMA, POST_FIELDS, POST_SCHEMA

TEXT = st.text(alphabet=st.characters(blacklist_categories=["Cs"]), max_size=40) | st.sampled_from(
    ["<b>&amp;</b>", "a=b 'q' \"dq\"", "line\nbreak\ttab", "emoji 😀 日本語", "\\u0041 \\\\", ""])
RECORD = st.fixed_dictionaries({f: st.none() | TEXT for f in POST_FIELDS})


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(RECORD, min_size=1, max_size=30))
def test_decoding_undoes_encoding(spark, records):
    df = spark.createDataFrame([tuple(r[f] for f in POST_FIELDS) for r in records], POST_SCHEMA)
    encoded = sub.encode_posts(df).select(*POST_FIELDS, "value")
    for row in encoded.collect():
        assert json.loads(row.value) == {f: row[f] for f in POST_FIELDS if row[f] is not None}
    decoded = msg.decode_posts(encoded.select("value")).select(*POST_FIELDS, "corrupt").collect()
    def key(t):
        return tuple((v is None, v or "") for v in t)
    expected = sorted((tuple(r[f] for f in POST_FIELDS) for r in records), key=key)
    assert sorted((tuple(r[f] for f in POST_FIELDS) for r in decoded), key=key) == expected
    assert not any(r.corrupt for r in decoded)


VERSION = st.tuples(st.sampled_from(["a", "b", "c", "A", " a"]), st.integers(-5, 50), st.booleans())


@settings(max_examples=8, deadline=None, phases=[Phase.explicit, Phase.generate])
@given(st.lists(VERSION, min_size=1, max_size=40), st.lists(st.integers(0, 40), max_size=4),
       st.booleans())
def test_table_ignores_batching_and_replays(spark, versions, cuts, replay):
    def value(pid, score, valid):
        rec = {"id": pid, "title": "t", "text": "x", "url": "u", "community": "c", "username": "n",
               "timeStamp": "1", "score": str(score)}
        if not valid:
            rec.pop("title")
        return json.dumps(rec)
    rows = [("", value(*v), "forum.posts", 0, i, None) for i, v in enumerate(versions)]
    log = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    whole = sorted(map(tuple, msg.latest_posts(log).collect()), key=str)
    bounds = sorted(set([0, len(rows)] + [c for c in cuts if c < len(rows)]))
    accepted = msg.accepted_posts(msg.validated_log(log))
    parts = [accepted.where((F.col("offset") >= lo) & (F.col("offset") < hi)) for lo, hi in zip(bounds, bounds[1:])]
    if replay:
        parts.append(parts[0])
    stored = None
    for p in reversed(parts):
        v = msg.latest_versions(p)
        stored = v if stored is None else stored.unionByName(v)
    table = latest_by(stored, "id", ["seq", "seq_partition"], POST_FIELDS[1:]).select(*POST_FIELDS)
    assert sorted(map(tuple, table.collect()), key=str) == whole
