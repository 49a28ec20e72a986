"""A plain-Python statement of the feed triage, used to check the Spark jobs on small tables."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from datetime import datetime, timedelta, timezone
from email.utils import parsedate_to_datetime

TOPICS = ["dependencies", "research", "ecosystem"]


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def _child(el, name):
    for c in el:
        if _local(c.tag) == name:
            return c
    return None


def _text(el, name):
    c = _child(el, name)
    return None if c is None else (c.text if c.text is not None else "")


def _time(s):
    if s is None:
        return None
    s = s.strip()
    try:
        t = parsedate_to_datetime(s)
    except (TypeError, ValueError, IndexError):
        try:
            t = datetime.fromisoformat(s)
        except ValueError:
            return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=timezone.utc)
    return t.astimezone(timezone.utc).replace(tzinfo=None, microsecond=0)


def parse(payload):
    xml = payload["xml"]
    if xml is None or not xml.strip():
        return "missing", []
    try:
        root = ET.fromstring(xml)
    except ET.ParseError:
        return "malformed", []
    name = _local(root.tag)
    out = []
    if name == "rss":
        channel = _child(root, "channel")
        items = [] if channel is None else [c for c in channel if _local(c.tag) == "item"]
        for it in items:
            out.append(dict(title=_text(it, "title"), link=_text(it, "link"), summary_html=_text(it, "description"),
                            published=_time(_text(it, "pubDate")), updated=None))
    elif name == "feed":
        for e in [c for c in root if _local(c.tag) == "entry"]:
            link = None
            for ln in [c for c in e if _local(c.tag) == "link"]:
                if ln.get("rel") in (None, "alternate"):
                    link = ln.get("href")
                    break
            summary = _text(e, "summary")
            if summary is None:
                summary = _text(e, "content")
            out.append(dict(title=_text(e, "title"), link=link, summary_html=summary,
                            published=_time(_text(e, "published")), updated=_time(_text(e, "updated"))))
    else:
        return "not_a_feed", []
    for i, e in enumerate(out, start=1):
        t = (e["title"] or "").strip()
        e["title"] = t if t else "(sans titre)"
        e["link"] = e["link"].strip() if e["link"] is not None else None
        e["entry_position"] = i
    return None, out


def clean(html, limit=400):
    s = re.sub(r"<[^>]+>", " ", html or "")
    s = re.sub(r"\s+", " ", s).strip(" ")
    return s[:limit] + "…" if len(s) > limit else s


def score(title, summary, lexicon):
    text = (title + " " + summary).lower()
    hits = [(o, t, w) for o, t, w in sorted(lexicon) if t in text]
    return sum(w for _, _, w in hits), [t for _, t, w in hits if w > 0]


def keep(topic, s):
    if topic == "dependencies":
        return True
    return s >= 6 if topic == "research" else s >= 3


def entries(payloads, lexicon):
    rows = []
    for p in payloads:
        _, items = parse(p)
        for e in items:
            summary = clean(e["summary_html"])
            s, terms = score(e["title"], summary, lexicon)
            rows.append(dict(topic=p["topic"], source=p["source"], source_order=p["source_order"],
                             fetched_at=p["fetched_at"], entry_position=e["entry_position"], title=e["title"],
                             link=e["link"], entry_time=e["published"] or e["updated"], summary=summary,
                             score=s, terms=terms))
    return rows


def unseen(rows, seen_links):
    def order(r):
        t = TOPICS.index(r["topic"]) if r["topic"] in TOPICS else len(TOPICS)
        return (r["fetched_at"], t, r["topic"], r["source_order"], r["source"], r["entry_position"], r["title"],
                r["summary"])

    kept, done = [], set(seen_links)
    for r in sorted(rows, key=order):
        recent = r["link"] and (r["entry_time"] is None or r["entry_time"] >= r["fetched_at"] - timedelta(days=7))
        if recent and keep(r["topic"], r["score"]) and r["link"] not in done:
            done.add(r["link"])
            kept.append(r)
    return kept


def digest(rows):
    groups = {}
    for r in rows:
        groups.setdefault((r["fetched_at"].date(), r["topic"]), []).append(r)
    out = []
    for (day, topic), rs in groups.items():
        rs.sort(key=lambda r: (-r["score"], r["entry_time"] is not None, r["entry_time"] or datetime.min, r["link"]))
        for i, r in enumerate(rs, start=1):
            out.append((day, topic, i, r["link"], r["title"], r["source"], r["score"],
                        r["entry_time"].strftime("%d/%m/%Y") if r["entry_time"] else None,
                        ", ".join(r["terms"]), r["summary"], len(rs)))
    return out
