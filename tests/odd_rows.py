"""A small dataset of edge-case rows. All IDs, pages and malformed payloads are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import UTC, datetime

HOST = "http://community.example"
LARGE_INT = 2**53 + 1
EDGE_CASE_NAMES = [
    'a, "b"\\',
    " padded ",
    "",
    None,
    "line\nbreak\r\n",
    "Zoë™ 🎲",
    "#hash",
    "tab\tcr\r",
    "The the THE",
    "null",
]


def _make_playtimes() -> list[tuple]:
    rng = random.Random(1)
    rows = [
        (
            f"u{rng.randrange(90)}",
            rng.choice([1, 1, 1, LARGE_INT, 99, *range(1, 25)]),
            rng.choice(EDGE_CASE_NAMES),
            minutes,
        )
        for minutes in rng.choices(
            [None, -5, 0, 1, 1, 30, 61, 61, 500, 4000, 2_000_000], k=600
        )
    ]
    rows += [
        ("idle", 1, "x", 0),
        ("reset", 2, "x", 50),
        ("reset", 2, "x", None),
        ("loner", 0, "x", 7),
    ]
    rows += [(f"u{user}", 77, "rarely started", int(user == 0)) for user in range(8)]
    return [(3 * i, *row) for i, row in enumerate(rows)][::-1]


def _make_library_json(
    user: object, count: int | None = None, games: list | None = None, **extra: object
) -> str:
    return json.dumps(
        {
            "ownedGames": {"response": {"game_count": count, "games": games}},
            "user": user,
            **extra,
        }
    )


def _make_library_lines() -> list[tuple]:
    games_with_duplicates = [
        {"appid": 2, "name": "first", "playtime_forever": 9},
        {"appid": LARGE_INT, "name": 'é"\\\n', "playtime_forever": 3},
        {"appid": 2, "playtime_forever": -1},
        {"name": "no id", "playtime_forever": 100},
        {"appid": 1, "name": None, "playtime_forever": 12, "unknown": [{"deep": {}}]},
    ]
    valid_json = _make_library_json("cut", 1, [{"appid": 1, "playtime_forever": 5}])
    lines = [
        _make_library_json("u1", 5, games_with_duplicates),
        _make_library_json("u2", 7, games_with_duplicates[:2], note={"user": "u9"}),
        _make_library_json("u2"),
        _make_library_json("u3", 0, games_with_duplicates[:1]),
        _make_library_json("u4", None, games_with_duplicates[:1]),
        _make_library_json(
            "fresh", 2, [{"appid": 1, "playtime_forever": 80}, {"appid": 3}]
        ),
        " \t" + _make_library_json("101", 0) + "\r\n",
        _make_library_json("102", 3),
        _make_library_json(" u1", 0),
        '{"user": "u5", "ownedGames": {}}',
        '{"user": "u5", "ownedGames": {"response": null}}',
        '{"user": "007"}',
        _make_library_json("", 4, games_with_duplicates),
        _make_library_json(None, 4),
        "{}",
        valid_json[:-1],
        valid_json[:40],
        valid_json + " trailing",
        valid_json + valid_json,
        f"[{valid_json}]",
        valid_json.replace('"', "'"),
        "null",
        "<html>Too many requests</html>",
        " \r",
        "",
        None,
    ]
    timestamps = [
        datetime(2024, 3, 1, 23, 59, 59, tzinfo=UTC),
        datetime(2024, 3, 2, tzinfo=UTC),
        None,
    ]
    return [(10 * i, timestamps[i % 3], line) for i, line in enumerate(lines)]


def _make_app_details(rng: random.Random) -> dict:
    def choose_or_null(*values: object) -> object:
        return None if rng.random() < 0.04 else rng.choice(values)

    def sample_descriptions(*names: str | None) -> list | None:
        entries = [
            {"description": name} for name in rng.choices(names, k=rng.randrange(4))
        ]
        return choose_or_null(
            entries, [*entries, {"description": names[0]}], [None, *entries]
        )

    words = [
        "space",
        "Space",
        "war",
        "the",
        "The",
        "x",
        "<br>",
        "snake_case",
        "ÉTÉ",
        "été",
        "ゲーム",
        "42",
        "🎲",
    ]
    return {
        "type": choose_or_null("game", "game", "game", "mod", "dlc", "video", ""),
        "name": rng.choice(EDGE_CASE_NAMES),
        "detailed_description": choose_or_null(
            " ".join(rng.choices(words, k=rng.randrange(9)))
        ),
        "is_free": choose_or_null(True, False),
        "required_age": choose_or_null("0", "0", " 17\t", "012", "18", "18+"),
        "developers": choose_or_null(
            ["A"], ["A"], ["A", "B"], ["B", "A"], [None, "B"], [""], ["A,B"], []
        ),
        "publishers": choose_or_null(["P"], ["P", "P"], [], [None], ["é"], ["z"]),
        "platforms": choose_or_null(
            {"windows": True, "mac": choose_or_null(True, False), "linux": False}
        ),
        "price_overview": choose_or_null(
            {"initial": 0}, {"initial": 999}, {"initial": 5999}
        ),
        "metacritic": choose_or_null({"score": rng.randrange(100)}),
        "achievements": choose_or_null({"total": 0}, {"total": 12}, {"total": None}),
        "release_date": {
            "date": choose_or_null(
                "1 Nov, 2012", "Mar 2015", "2020", "2019", "99", "2011 ", "Coming Soon"
            )
        },
        "genres": sample_descriptions("Action", "action", "RPG", "", None),
        "categories": sample_descriptions(
            "Co-op", "Local Co-op", "Single-player", "MMO", "Stats", None
        ),
    }


def _make_catalog_records() -> list[tuple]:
    rng = random.Random(2)
    tags = [
        ["RPG", "Fun", "RPG"],
        ["fun", None, " "],
        [],
        [None],
        None,
        ['q"uote', "com,ma"],
    ]
    rows = [
        (5, "failed first", "{}", None, {"success": False}),
        (6, None, None, [], None),
        (7, "", "", [], {}),
    ]
    rows.append((8, "no data", "{", ["Fun"], {"success": True}))
    rows += [
        (
            appid,
            rng.choice(EDGE_CASE_NAMES),
            "{}",
            rng.choice(tags),
            {"success": True, "data": _make_app_details(rng)},
        )
        for appid in [*range(1, 70), LARGE_INT, 1, 2, 2]
    ]
    return [(2 * i, *row) for i, row in enumerate(rows)][::-1]


def _make_app_fetches() -> list[tuple]:
    def make_response(appid: int, **data: object) -> str:
        return json.dumps({str(appid): {"success": True, "data": data}})

    tags_div = '<div id="t" class="glance_tags popular_tags">'
    rows = [
        (100, "details", make_response(100, type="game", name="old")),
        (
            100,
            "details",
            make_response(
                100,
                type="game",
                name="new é",
                required_age=18,
                price_overview={"initial": 5},
            ),
        ),
        (100, "details", None),
        (100, "schema", '{ "game" : {} }\n'),
        (
            100,
            "store",
            f'<a>no</a>{tags_div}<a href="x">\n A  b\t</a><abbr>no</abbr><a></a><a>R&amp;B</a></div><a>no</a>',
        ),
        (101, "details", make_response(999, required_age="17+")),
        (101, "schema", '{"game": {'),
        (
            101,
            "store",
            f'<div class="glance_tags"><a>no</a></div>{tags_div}<a>open end</a><a>cut',
        ),
        (102, "details", '{"102": {"success": false}, "1": {"success": true}}'),
        (102, "schema", " { } "),
        (102, "store", f"{tags_div}</div>{tags_div}<a>second</a></div>"),
        (103, "details", make_response(103)[:-1]),
        (103, "schema", None),
        (103, "store", '<div data-class="glance_tags popular_tags"><a>no</a></div>'),
        (104, "details", "{}"),
        (104, "schema", "[]"),
        (104, "store", ""),
        (105, "details", '{"105": {"success": true}, "note": "unknown field"}'),
        (106, "details", make_response(106)),
        (5, "details", make_response(5, type="game")),
        (LARGE_INT, "details", make_response(LARGE_INT) + "}"),
        (300, "details", make_response(300)),
    ]
    return [(i, *row) for i, row in enumerate(rows)][::-1]


def _make_community_pages() -> list[tuple]:
    def make_member_row(inner_html: str) -> str:
        return f'<div class="memberRow">{inner_html}</div>'

    def make_group_link(name: str) -> str:
        return f'<a href="{HOST}/groups/{name}"\nclass="linkStandard">{name}</a>'

    def make_pagination(*hrefs: str | None) -> str:
        return "".join(
            (
                f'<a class="pagelink" href="{href}">n</a>'
                if href
                else '<a class="pagelink">'
            )
            for href in hrefs
        )

    def make_links(*paths: str) -> str:
        return "".join(f'<a title="x" href="{HOST}{path}">x</a>' for path in paths)

    group_list_html = (
        make_group_link("outside")
        + make_member_row(
            '<a class="linkStandard">no href</a>'
            + make_group_link("a")
            + make_group_link("x")
        )
        + make_member_row("none")
    )
    group_list_html += (
        f'<div class="memberRowHeader">{make_group_link("x")}</div>'
        + make_member_row(make_group_link("a"))
        + make_member_row(make_group_link("b"))[:-6]
    )
    non_member_links = f'<link href="{HOST}/id/x"><a data-href="{HOST}/id/x"><a href="http://communityXexample/id/x">'
    invalid_page_hrefs = [None, "?p=0", "?p=2&x", "x"]
    rows = [
        ("list", "group_list", make_member_row(make_group_link("stale"))),
        ("list", "group_list", group_list_html),
        ("list", "group_list", None),
        (
            f"{HOST}/groups/a",
            "group",
            make_pagination("?p=9", "x?p=004") + '<a class="pagelink2" href="?p=7">',
        ),
        (f"{HOST}/groups/b", "group", make_pagination("?p=1")),
        (f"{HOST}/groups/unlisted", "group", make_pagination("?p=10001")),
        *(
            (f"{HOST}/groups/c{n}", "group", make_pagination("?p=2", href))
            for n, href in enumerate(invalid_page_hrefs)
        ),
        (f"{HOST}/groups/d", "group", make_pagination("?p=1234567890")),
        (
            f"{HOST}/groups/a?p=0",
            "members",
            make_links("/profiles/101/games", "/profiles/101", "/profiles/", "/ID/x"),
        ),
        (
            f"{HOST}/groups/a?p=1",
            "members",
            make_links("/id/bee", "/id/unsaved", "/id/nobody", "/profiles/u1")
            + non_member_links,
        ),
        (f"{HOST}/groups/a?p=2", "members", make_links("/profiles/done")),
        (f"{HOST}/groups/a?p=3", "members", "no links"),
        (f"{HOST}/groups/a?p=4", "members", make_links("/profiles/beyond")),
        (f"{HOST}/groups/a?p=01", "members", make_links("/profiles/padded")),
        (f"{HOST}/groups/b?p=0", "members", None),
        (f"{HOST}/groups/unlisted?p=0", "members", make_links("/profiles/unlisted")),
        (
            f"{HOST}/id/bee?xml=1",
            "profile",
            "<accountID64></accountID64><accountID64>102x<accountID64>9",
        ),
        (f"{HOST}/id/nobody?xml=1", "profile", "<accountid64>5</accountid64>"),
        (f"{HOST}/id/failed?xml=1", "profile", None),
    ]
    return [(i, *row) for i, row in enumerate(rows)][::-1]


def _make_friend_lists() -> list[tuple]:
    def make_friends_json(*friend_ids: str | None) -> str:
        return json.dumps(
            {
                "friendslist": {
                    "friends": [
                        {"accountid": friend_id, "friend_since": 1}
                        for friend_id in friend_ids
                    ]
                }
            }
        )

    rows = [
        ("u1", make_friends_json("u1", "a", "a", "", None)),
        ("u1", make_friends_json("b")),
        ("a", make_friends_json("c", "u1")),
    ]
    rows += [
        ("b", "{}"),
        ("c", make_friends_json("d", "b")),
        ("d", make_friends_json("cut")[:-2]),
        ("d", None),
        ("island", make_friends_json("u1")),
    ]
    return [(i, *row) for i, row in enumerate(rows)]


def make_tables() -> dict[str, list[tuple]]:
    appids = [*range(1, 20), *range(100, 108), LARGE_INT, 1, 100]
    ledger = {"users": [" u3\r", None, "", "7"], "apps": ["106 ", "0100", "u1"]}
    ledger["pages"] = [f"\t{HOST}/groups/a?p=2"] * 2
    requests = [
        ("u1", 1),
        ("u1", 1),
        ("u1", 404),
        ("u2", None),
        ("u3", 9),
        ("u0", 77),
        ("loner", 1),
        ("loner", 0),
    ]
    return {
        "playtimes": _make_playtimes(),
        "library_lines": _make_library_lines(),
        "catalog_records": _make_catalog_records(),
        "app_list": [
            (i, appid, EDGE_CASE_NAMES[i % len(EDGE_CASE_NAMES)])
            for i, appid in enumerate(appids)
        ],
        "app_fetches": _make_app_fetches(),
        "community_pages": _make_community_pages(),
        "user_id_lines": [
            (line,)
            for line in [
                "u1",
                " u1\t",
                "u2\r",
                "u3",
                "u5",
                "007",
                "cut",
                "a\rb",
                "",
                " ",
                None,
            ]
        ],
        "crawl_ledger": [
            (name, line) for name, lines in ledger.items() for line in lines
        ],
        "friend_lists": _make_friend_lists(),
        "rec_requests": [
            *requests,
            ("idle", 1),
            ("fresh", 404),
            (None, 1),
            (None, None),
        ],
        "blocked_apps": [(3,), (3,), (404,)],
        "stop_words": [("the",), ("war",)],
    }
