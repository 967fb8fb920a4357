"""An inferred class, compiled as a bracket expression, accepts exactly its members."""

from collections import defaultdict

import regex

from regexmine.plans import charclass_queries
from regexmine.sources import tables

DOMAIN_END = {"latin1": 0xFF, "unicode": 0x10FFFF}


def _domain(name):
    return [cp for cp in range(1, DOMAIN_END[name] + 1) if not 0xD800 <= cp <= 0xDFFF]


def test_rendered_classes_accept_exactly_their_members(spark, small_dir):
    classes = {r["request_id"]: r["class"]
               for r in charclass_queries.class_infer(spark, small_dir).collect()}
    members = defaultdict(set)
    for r in charclass_queries.class_members(spark, small_dir).collect():
        members[r["request_id"]].add(r["cp"])
    domains = {r["request_id"]: r["domain"]
               for r in tables.class_requests(spark, small_dir).collect()}
    checked = 0
    for rid, cls in classes.items():
        if cls == "[]":
            assert not members[rid]
            continue
        compiled = regex.compile(cls)
        accepted = {cp for cp in _domain(domains[rid]) if compiled.fullmatch(chr(cp))}
        assert accepted == members[rid], (rid, cls)
        checked += 1
    assert checked > 0
