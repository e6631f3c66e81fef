"""Edge-case rows for every input table. All content, including the corrupted text, is synthetic test data."""

import json
from datetime import datetime, timedelta
from math import inf, nan

from tests.made_images import bmp, make_random_pixels, plain, png

# This local time does not exist in the test session's time zone because it falls in the DST gap.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 15, 250_000)
MAY_TIMESTAMP = datetime(2024, 5, 1, 23, 59, 59)
LARGE_INT = 2**40


def make_event(
    event_type,
    product_id,
    user_id,
    price,
    days_ago=0,
    code="home.tea",
    brand="acme",
    session="s",
):
    event_time = (
        None if days_ago is None else DST_GAP_TIMESTAMP - timedelta(days=days_ago)
    )
    return (
        event_time,
        event_type,
        product_id,
        2**62,
        code,
        brand,
        price,
        user_id,
        session,
    )


def make_message(
    topic: str,
    offset: int,
    payload,
    arrival_time: datetime = MAY_TIMESTAMP,
    partition: int = 0,
):
    body = (
        payload
        if payload is None or isinstance(payload, bytes)
        else json.dumps(payload).encode()
    )
    return topic, partition, offset, arrival_time, None, body


def post(post_id, **fields):
    return {"content_type": "post", "id": post_id, **fields}


def comment(comment_id, post_id, **fields):
    return {"content_type": "comment", "id": comment_id, "post_id": post_id, **fields}


def update(post_id, **fields):
    return {"content_type": "post_update", "id": post_id, **fields}


def make_fetch(
    fetch_id: int,
    kind: str,
    post_id: str,
    status=200,
    at: datetime = MAY_TIMESTAMP,
    **fields,
):
    return {
        "fetch_id": fetch_id,
        "fetch_kind": kind,
        "post_id": post_id,
        "status": status,
        "fetched_at": at,
        **fields,
    }


def make_quote_html(text: str, author: str) -> str:
    return f'<div class="quote"><span class="text">{text}</span> by <small class="author">{author}</small></div>'


SHOP_EVENTS = [
    *[make_event("purchase", 1, 1, 166.67, days_ago=6)] * 6,
    *[make_event("purchase", 10, 2, 100.0, days_ago=6, session=None)] * 10,
    *[make_event("purchase", 9, 3, 0.1, days_ago=14, session=None)] * 4,
    *[make_event("view", 1, 4, 5.0)] * 60,
    make_event(
        "purchase",
        LARGE_INT + 1,
        LARGE_INT + 1,
        1000.005,
        days_ago=30,
        code=None,
        brand=None,
    ),
    make_event("purchase", 2, 5, 20.0, days_ago=None, code=".lead", brand=""),
    make_event("View", 2, 5, 20.0, code="Unknown", brand=' "quoted", \\ é🙂 '),
    make_event(None, 2, 6, 1e300, code="", brand="two\r\nlines"),
    make_event("cart", 3, 6, 2.5, code="solo", brand='"', session="#\\"),
    make_event("remove_from_cart", 3, 7, 2.5, brand="￿"),
    *(make_event("purchase", 4, 8, price) for price in (0.0, -1.0, nan, inf, None)),
    make_event("view", None, 9, 1.0),
    make_event("view", 5, None, 1.0),
    (None,) * 9,
]

LOG_LINES = [
    "03-09 08:15:02.120  41  42 W Radio : weak",
    "03-09 08:15:02.120  41  42 W Radio : weak",
    "03-09 08:15:02.120 041\t42\x0bE\tTwo words\t: a: b",
    "03-09 08:15:02.120 41 42 F Kernel: panic",
    "03-09 08:15:02.120 41 42 I  :",
    " 03-09 08:16:02.1 41 42 D no tag",
    "02-29 23:59:59.999 1 1 V Leap: day",
    "03-12 02:30:00.000 1 1 V Gap: hour",
    "13-40 25:61:00.000 1 1 I Range: none",
    "03-09 24:00:00.000 1 1 I Range: none",
    "2024-03-09T10:11:12Z [warning] disk",
    "at 01-02 03:04 saw 05-06 07:08:09.1 1 2 E x",
    "[Warn] 12:13:14 then i left",
    "éE 𝐀W _I 9D v.",
    "a b c d E",
    "٠٣-٠٩ ٠٨:١٥:٠٢.١٢٠ 41 42 X Tag: x",
    "",
]

CITY_LINES = [
    "Country,City,AccentCity,Region,Population,Latitude,Longitude",
    "country,a,b",
    "",
    "aa,one,Óne,01,999,28.65,77.2",
    "aa,two,Two,01,1000,28.6,77.2",
    "aa,tie,Tie,01, +1000 ,28.649999999999999999,77.24,extra",
    "bb,south,South,,10,-0.04,-.04",
    "bb,north,North,,020, 0.04 ,0.",
    "bb,half,Half,,5,-0.05,0",
    "cc,lost,Lost,,7,,1",
    "cc,lost,Lost,,7,,1",
    "cc,odd,Odd,,2147483647,1e3,NaN",
    'cc,"comma, town",Comma,,5,1,1',
    *(
        f"dd,bad,Bad,,{population},1,1"
        for population in (
            "",
            "0",
            "-5",
            "1.0",
            "2147483648",
            "9" * 30,
            "n/a",
            "٥",
            "5\t",
        )
    ),
]

TREE_LINES = [
    "point;district;genus;species;family;planted;height;girth;address",
    "p;1;Acer;s;f;1900;10;1;a",
    "p;1;Acer;s;f;1900;;1;a",
    "p;1; Acer;s;f;1900;\t-1.5e1 ;1;a",
    "p;1;;s;f;1900;.5",
    "p;1;;;;;",
    "",
    *(
        f"p;1;Pinus;s;f;1900;{height};1;a"
        for height in ("?", "12,5", "12.5 m", "NaN", "1e999", "1d", "0x10")
    ),
]

REVIEWS = [
    ("P1", "U1", "5", "1700000000", "first", " <b>Awful</b> & bad, café <i\n>tea "),
    ("P1", "U1", "1", "1700000000", "again", " <b>Awful</b> & bad, café <i\n>tea "),
    ("P2", "U1", "1", "0", None, "GOOD good, great!"),
    (
        "P2",
        "U2",
        "3",
        "99999999999",
        'a "b", \\',
        "fine " * 59 + "xy goodness " + "awful " * 20,
    ),
    ("P2", "U3", "3", "1", "", "run of " + "!" * 15),
    ("P2", "U4", "5", "1", "", "run of " + "!" * 16),
    ("P2", "U5", "2", "1", "two\r\nlines", "breaks" + "\n" * 16 + "and" + "aA" * 9),
    ("P2", "U6", "4", "1", "s", "123456789"),
    ("P2", "U7", "4", "1", "s", "good 67890"),
    ("", "U8", "4", "1", "s", "é good and padded\t\t é"),
    *(
        ("P3", "U9", score, "1", "s", "a long enough text")
        for score in ("0", "4.5", " 5", "+5", "2147483648", 'five, "x"', "", None)
    ),
    *(
        ("P3", "U9", "5", timestamp, "s", "a long enough text")
        for timestamp in ("-1", "123456789012", "1\n", "last week", None)
    ),
    (None, None, "5", "1", "s", ""),
    ("P3", "U9", "5", "1", "s", None),
    *(
        (
            "P4",
            "U0",
            "45"[index % 2] if index else "2",
            str(index),
            "s",
            "a long enough text",
        )
        for index in range(32)
    ),
]

AREA_RATES = [
    ("Alpha", 5.0, 0.3, 0.1, 4.0, 1.0, 1.0, 5.0, 1.0, 1.0),
    ("Alpha", 5.0, 0.3, 0.1, 4.0, 1.0, 1.0, 5.0, 1.0, 1.0),
    ("alpha", 10.0, 20.1, 20.0, nan, 1.0, 1.0, inf, 1.0, 1.0),
    ('Île "B", The', 20.0, 30.0, 0.0, 19.0, 1.0, 1.0, 19.995, 1.0, 1.0),
    ("Zeta", 4.9, 1.0, 8.0, 5.0, None, None, 5.0, None, None),
    ("Eta", 4.995, 1.0, 8.0, None, None, None, None, None, None),
    ("Theta", 10.0, 12.0, 8.0, 9.0, None, None, 5.0, None, None),
    ("No male", 7.0, None, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    ("Not a number", nan, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0, 1.0),
]

TWEETS = [
    ("@al The CAFÉ is not good #yum 42", "positive", "joy", DST_GAP_TIMESTAMP),
    (
        "good PRICE good\u0085price www.x.example/a　now http",
        "positive",
        "joy",
        datetime(2024, 3, 10, 3),
    ),
    (
        "bad@é_1x day #@tag @#both a-b-c",
        "negative",
        "anger",
        datetime(2024, 3, 10, 2, 59, 59, 999_999),
    ),
    ("see https://x.example/good", "neutral", "Joy", None),
    ("[deleted]", "neutral", None, DST_GAP_TIMESTAMP),
    ("the and 🙂", "negative", "fear", DST_GAP_TIMESTAMP),
    ("", "neutral", None, DST_GAP_TIMESTAMP),
    (None, "neutral", "neutral", DST_GAP_TIMESTAMP),
    ("stray label here", "Positive", None, DST_GAP_TIMESTAMP),
    ("stray label here", None, None, DST_GAP_TIMESTAMP),
]

QUOTE_PAGES = [
    (
        200,
        f"<script>'{make_quote_html('code', 'X')}'</script><!-- {make_quote_html('note', 'X')} --><p>{make_quote_html('a', 'A')}",
    ),
    (
        200,
        "<DIV CLASS='wide quote'><SMALL class=author> B&amp;b </SMALL><SPAN class='text big'>x<br><em>y</SPAN>z",
    ),
    (
        200,
        '<div class="quote"><span class="text">lone</span></div><div class="Quote"></div>'
        + make_quote_html("", "C"),
    ),
    (
        200,
        make_quote_html("kept", "D")
        + "</span></div><![broken[ >"
        + make_quote_html("after", "G")
        + "<",
    ),
    (200, ""),
    (200, None),
    (503, make_quote_html("failed", "E")),
    (None, make_quote_html("timed out", "F")),
]

MESSAGES = [
    make_message(
        "posts",
        0,
        post(
            "a",
            title="**Good** &amp;amp; [b](http://x.example) c_d",
            score=-2.9,
            community="Tea",
        ),
        DST_GAP_TIMESTAMP,
    ),
    make_message(
        "posts",
        1,
        post(
            "a",
            title="good again",
            score="12",
            image_urls=["u404", None, "u1?x=.gif", "u2", "u3.JPEG?q"],
        ),
    ),
    make_message(
        "posts",
        2,
        post(
            "b",
            title=None,
            selftext=None,
            author="None",
            created_utc="2024-03-10T02:30:00+05:30",
        ),
    ),
    make_message(
        "posts",
        3,
        post(
            "c",
            title=5,
            selftext="www.x.example  &apos;hi&#x27; &copy",
            author=7,
            community=1,
            is_self="TRUE",
        ),
    ),
    make_message(
        "posts",
        4,
        post(
            "",
            title="[removed]",
            score="n/a",
            upvote_ratio="0.5",
            over_18=1,
            has_media=2,
            media_type=None,
        ),
    ),
    make_message(
        "posts",
        5,
        post(
            7,
            title="",
            score=10**30,
            num_comments=True,
            upvote_ratio="NaN",
            image_urls="u2",
            extra={"k": [1]},
        ),
    ),
    make_message(
        "posts",
        0,
        post(
            "d",
            title="the and",
            created_utc="2024-02-30T00:00:00+00:00",
            image_urls=["u2"],
        ),
        partition=1,
    ),
    make_message("posts", 6, {"id": "e", "title": "no kind"}, datetime(2024, 5, 2)),
    make_message("posts", 7, {"content_type": "POST", "id": "a"}),
    make_message(
        "comments",
        0,
        comment(
            "k1",
            "a",
            body="https://x.example/only",
            post_title="_t_",
            depth="1.9",
            is_top_level="1",
        ),
    ),
    make_message(
        "comments", 1, comment("k2", None, body=None, post_title=None, author="")
    ),
    make_message(
        "comments", 2, comment(None, "", body=["x"], post_title=3, score=None)
    ),
    make_message(
        "comments", 3, comment("k4", "orphan", body="[deleted]", community="ÉTÉ")
    ),
    make_message(
        "comments",
        4,
        update("a", updated_score="1001", updated_num_comments=5.9, score_growth="x"),
        MAY_TIMESTAMP,
    ),
    make_message(
        "updates",
        0,
        update("a", updated_score=10, updated_upvote_ratio=1),
        DST_GAP_TIMESTAMP,
    ),
    make_message(
        "updates",
        1,
        update(
            "b", updated_score=-4, updated_num_comments=51, original_upvote_ratio=" "
        ),
    ),
    make_message("updates", 2, update("", updated_score=1)),
    *(
        make_message(topic, 100 + index, payload)
        for topic in ("updates", "tweets", "quotes")
        for index, payload in enumerate(
            [
                None,
                b"",
                b"null",
                b"[{}]",
                b'{"id": "cut',
                b"{} trailing",
                b"{},{}",
                b"{'id': 1}",
            ]
        )
    ),
    make_message("updates", 200, b'{"content_type": "post", "id": "\xff"}'),
    make_message(
        "updates", 201, rb'{"content_type": "post\u005fupd\u0061te", "id": "escaped"}'
    ),
    make_message(
        "tweets",
        0,
        {"id": LARGE_INT, "text": "Good PRICE @shop", "sentiment_label": "positive"},
    ),
    make_message("tweets", 1, {"id": "5", "text": None}),
    make_message(
        "quotes",
        0,
        {
            "title": "Citation de Quote by Ann",
            "summary": 'A "glove", really',
            "url": None,
        },
        DST_GAP_TIMESTAMP,
    ),
    make_message("quotes", 1, {"title": "Bo", "summary": "good good BAD"}),
    make_message("quotes", 2, {"title": None, "summary": "life"}),
    make_message("quotes", 3, {}),
    make_message(
        "quotes",
        4,
        b'{"title": "Fe\xffar \xef\xbf\xbd",\r\n "summary": "pa\xe2\x80in"}',
    ),
    make_message(
        "quotes",
        5,
        '{"title": "Zoé",\r\n "summary": "Fear\\nof life and death"}'.encode(),
    ),
]

FETCHES = [
    make_fetch(
        1,
        "listing",
        "n1",
        at=DST_GAP_TIMESTAMP,
        title="&amp;amp; *x*",
        url="http://x.example/a.PNG",
        preview_urls=["p"],
        created_utc=1710037815,
        edited=5,
    ),
    make_fetch(
        2,
        "listing",
        "n2",
        is_gallery=True,
        url="https://i.pics.example/a?b&amp;c",
        author="None",
        community="Tea",
        permalink="/c/Tea/n2/",
        gallery=[
            {"status": "valid", "u": "g&amp;1"},
            {"status": "failed", "u": "g2"},
            None,
            {"status": "valid", "u": "", "gif": "g3"},
            {"status": "valid", "u": "g&1"},
            {"status": "valid"},
        ],
    ),
    make_fetch(
        3,
        "listing",
        "n3",
        gallery=[{"status": "valid", "u": "unused"}],
        preview_urls=["", None, "p&amp;", "p&"],
        edited=0,
    ),
    make_fetch(4, "listing", "n3", is_self=True, author="", score=3),
    make_fetch(5, "listing", "n4", is_video=True, url="a.png\n"),
    make_fetch(6, "listing", "n5", status=None),
    make_fetch(
        7,
        "thread",
        "a",
        score=5,
        comments=[
            {"id": "k", "parent_id": "t3_a", "body": "hi"},
            None,
            {"id": "k", "author": ""},
        ],
    ),
    make_fetch(8, "thread", "a", at=datetime(2024, 5, 3), comments=[{"id": "later"}]),
    make_fetch(9, "thread", "b", status=500, comments=[{"id": "failed"}]),
    make_fetch(
        10,
        "thread",
        "b",
        at=datetime(2024, 5, 2),
        comments=[{"id": "retried", "parent_id": "t1_k"}],
    ),
    make_fetch(11, "thread", "c"),
    make_fetch(12, "thread", "e", comments=[{"id": "post came late"}]),
    make_fetch(13, "thread", "unknown", comments=[{"id": "orphan"}]),
]

RED = plain(16, 26, (250, 0, 10))
BLUE = plain(40, 17, (0, 20, 240))
IMAGE_RESPONSES = [
    ("u404", DST_GAP_TIMESTAMP, 200, "image/png", png(RED), "Paper Lantern"),
    ("u404", MAY_TIMESTAMP, 404, "text/html", b"<h1>Sorry</h1>", "sports car"),
    (
        "u1?x=.gif",
        MAY_TIMESTAMP,
        200,
        "image/bmp; image/png",
        bmp(RED),
        "Paper Lantern",
    ),
    ("u2", MAY_TIMESTAMP, 200, "text/plain", png(BLUE), "ice cream van"),
    (
        "u2",
        MAY_TIMESTAMP,
        200,
        "application/octet-stream",
        png(make_random_pixels(300, 280), [0]),
        "wool sock",
    ),
    ("u3.JPEG?q", MAY_TIMESTAMP, 200, "image/x-odd", b"", ""),
    ("u4", MAY_TIMESTAMP, 200, None, png(BLUE)[:-5], "ice cream van"),
    ("u5", MAY_TIMESTAMP, 200, "image/png", None, None),
    ("u6", MAY_TIMESTAMP, None, None, None, None),
]

EMBEDDINGS = [
    *(make_random_pixels(1, 64, 1, seed).ravel() / 255 for seed in range(3)),
    [0.0] * 64,
    [0.0] * 64,
    [1e4] + [0.0] * 63,
    [1.0] * 63,
    [None] + [1.0] * 63,
    [nan] + [1.0] * 63,
    [],
    None,
]

EDGE_CASE_ROWS = {
    "shop_events": SHOP_EVENTS,
    "device_logs": [(index, "phone.log", line) for index, line in enumerate(LOG_LINES)],
    "food_reviews": [(index, *row) for index, row in enumerate(REVIEWS)],
    "word_lexicon": [
        ("good", 0.5, 0.25),
        ("great", 1.0, 0.75),
        ("bad", -0.5, 0.5),
        ("awful", -1.0, 1.0),
        ("go", 0.25, 0.0),
    ],
    "city_lines": list(enumerate(CITY_LINES)),
    "area_rates": AREA_RATES,
    "tree_lines": list(enumerate(TREE_LINES)),
    "tweets": [(index, *row) for index, row in enumerate(TWEETS)],
    "quote_pages": [
        (index, f"https://sayings.example/{index}", DST_GAP_TIMESTAMP, *row)
        for index, row in enumerate(QUOTE_PAGES)
    ],
    "broker_messages": MESSAGES,
    "post_fetches": FETCHES,
    "image_responses": [(index, *row) for index, row in enumerate(IMAGE_RESPONSES)],
    "documents": list(
        enumerate(
            [
                "you fool",
                "kind words",
                "you fool",
                None,
                "[removed]",
                "more kind words",
                "unlabelled",
            ]
        )
    ),
    "labels": [
        (0, 0, 1),
        (1, 1, 0),
        (2, 0, 1),
        (3, 0, None),
        (4, 0, 7),
        (5, 1, 0),
        (99, 0, 1),
    ],
    "embeddings": list(enumerate(EMBEDDINGS)),
}
