"""Generate random tables with ties, duplicates, default values and malformed JSON.

All data, including the corrupted text, is synthetic. Events are skewed so that one account has a
third of them, and fields have low cardinality so that edge cases occur in combination.
"""

import json
import random
from datetime import datetime, timedelta

from playtally.schema import (
    DEFAULT_DATE,
    ENVELOPE_FIELDS,
    EVENT_FIELDS,
    JSON_FIELDS,
    NESTED_BLOCKS,
)
from tests.support import date_after_launch, make_event

RUNS = ["baseline"] * 5 + ["more_whales", "cheap_traffic", "trial 1/α", "007", ""]
SOURCES = ["organic", "organic", "ads", "ads", "Ads ", "reseller", "ünlisted"]
VARIANTS = {
    "onboarding_length": ["control", "brief"],
    "starter_pack_price": ["control", "budget", "premium"],
    "gacha_pity_display": ["control", "shown"],
    "late_game_offer": ["control", "half_off"],
    "energy_regen_rate": ["control", "fast"],
    "unlisted test": ["a", "control"],
}

_STAGE_FIELDS = {
    "chapter": [1, 2, 11],
    "stage": [1, 2, 120],
    "stage_id": ["a", "a", "A"],
}
_HERO_FIELDS = {"hero_id": ["ivy", "Ivy", "benched", ""]}
_CURRENCY_FIELDS = {
    "currency": ["gems", "gold", ""],
    "amount": [0, 10, 20],
    "balance_after": [10, 20, 30],
}
_AD_FIELDS = {"placement": ["shop", "map"], "ad_network": ["one", "two"]}
_PRODUCT_FIELDS = {
    "product_id": ["starter_pack", "pouch", "ghost"],
    "price_usd": [0.01, 0.59, 1.295, 4.99, 5, 95],
}
PAYLOADS = {
    "session_start": {
        "is_first_session": [True, False],
        "install_source": SOURCES,
        "time_since_last_session_sec": [0, 1800, -1800],
    },
    "session_end": {
        "session_duration_sec": [0, 0, 300, 301],
        "events_count": [0, 1],
        "stages_played": [0],
        "gems_spent": [0],
        "gold_spent": [0],
    },
    "economy_source": _CURRENCY_FIELDS | {"source": ["quest", "shop"]},
    "economy_sink": _CURRENCY_FIELDS | {"sink": ["summon", "shop", "energy_refill"]},
    "stage_start": _STAGE_FIELDS
    | {"hero_ids": [[], ["ivy", "ivy", "", None, 4], ["ivy", "örn"]]},
    "hero_levelup": _HERO_FIELDS | {"gold_spent": [5, 5_000_000_000]},
    "stage_complete": _STAGE_FIELDS
    | {"stars": [1, 3], "is_first_clear": [True, False]},
    "stage_fail": _STAGE_FIELDS
    | {"team_power": [90, 110], "required_power": [0, 100, -5]},
    "player_levelup": {
        "new_level": [2, 3, 5],
        "unlocked_features": [[], ["é", "Z", None, 4], ["arena"]],
    },
    "gacha_summon": {
        **_HERO_FIELDS,
        "banner_id": ["always", "early", "draft", "ghost"],
        "summon_index": [1, 2, 10],
        "summon_cost_currency": ["gems", "summon_tickets"],
        "summon_cost_amount": [1, 300],
        "hero_rarity": ["common"] * 20 + ["rare", "epic", "legendary", "Legendary"],
        "pity_counter_before": [0, 0, 1, 74, 75, 88, 89],
        "pity_counter_after": [0, 1, 1, 2],
        "pity_triggered": [False, False, True],
    },
    "shop_view": {},
    "iap_initiated": _PRODUCT_FIELDS,
    "iap_failed": _PRODUCT_FIELDS | {"fail_reason": ["cancelled", "network"]},
    "iap_purchase": _PRODUCT_FIELDS
    | {
        "product_name": ["Pack ★", "PACK"],
        "purchase_number": [1, 2],
        "is_first_purchase": [True, False],
    },
    "ad_opportunity": {"placement": ["shop", "map", "never shown"]},
    "ad_started": _AD_FIELDS,
    "ad_skipped": _AD_FIELDS,
    "ad_completed": _AD_FIELDS | {"reward_amount": [5, 30]},
    "arena_battle_end": {
        "result": ["win", "win", "lose", "WIN"],
        "rating_change": [16, -16, 15],
    },
    "guild_join": {"guild_id": ["g1", "G1", ""]},
    "guild_leave": {"guild_id": ["g1", "G1"]},
    "guild_boss_attack": {"guild_id": ["g1", "g2"], "damage_dealt": [7, 5_000_000_000]},
    "daily_login": {
        "login_streak": [0, 1, 1, 2, 7],
        "reward_day": [1, 1, 30],
        "is_streak_bonus": [True, False],
        "reward_currency": ["gold", "gems"],
        "reward_amount": [0, 100],
    },
    "player_state_snapshot": {
        "gold_balance": [1, 5_000_000_000],
        "gems_balance": [0, 9],
        "team_power": [3],
        "arena_rating": [1000],
        "guild_id": ["g1"],
        "heroes_by_rarity": [{"legendary": 2}, {"legendary": "3"}, {}],
    },
    "tutorial_step": {
        "step_number": [1, 2],
        "step_name": ["Café", "Duel"],
        "is_skipped": [True, False],
    },
    "tutorial_complete": {"total_duration_sec": [100, 205], "steps_skipped": [0, 3]},
}
_EVENT_NAMES = [
    *PAYLOADS,
    *["session_start"] * 5,
    *["gacha_summon", "ad_completed"] * 2,
    "Session_Start",
    "",
]
_TYPE_NAMES = {
    str: "string",
    int: "integer",
    float: "number",
    bool: "boolean",
    list: "array",
    dict: "object",
}
_INVALID_VALUES = [None, "n/a", "", 2.5, 7, True, [1], {"a": 1}]


def _corrupt_fields(rng: random.Random, fields: dict) -> dict:
    """Return a copy with a few random fields dropped, stringified or replaced with invalid values."""
    result = {}
    for name, value in fields.items():
        draw = rng.random()
        if draw > 0.12:
            result[name] = value
        elif draw > 0.08:
            result[name] = value if isinstance(value, str) else json.dumps(value)
        elif draw > 0.03:
            result[name] = rng.choice(_INVALID_VALUES)
    return result


def _random_json_text(rng: random.Random, fields: dict) -> str:
    """Serialize fields with random formatting, occasionally returning malformed or non-object JSON."""
    extra_fields = (
        {"debug": {"price_usd": 999, "is_first_session": True}}
        if rng.random() < 0.05
        else {}
    )
    text = json.dumps(
        extra_fields | fields,
        ensure_ascii=rng.random() < 0.5,
        separators=rng.choice([(",", ":"), (" , ", " : ")]),
    )
    if rng.random() > 0.06:
        return text
    truncated = text[: rng.randrange(len(text))]
    return rng.choice(
        [
            json.dumps(text),
            truncated,
            f"[{text}]",
            f"{text} x",
            text.replace('"', "'"),
            "null",
            "17",
        ]
    )


def _random_event(rng: random.Random) -> dict:
    event_name = rng.choice(_EVENT_NAMES)
    user_index = 1 if rng.random() < 1 / 3 else rng.randrange(60)
    age = rng.choice([-1, 0, 0, 0, 0, 1, 1, 2, 3, 7, 8, 30, 31, 60, 95])
    cohort = user_index % 3 * 4
    variant_rng = random.Random(user_index if rng.random() < 0.95 else rng.random())
    ab_tests = {
        test_name: variant_rng.choice(variants)
        for test_name, variants in VARIANTS.items()
    }
    payload = {
        field: rng.choice(values)
        for field, values in PAYLOADS.get(event_name, {}).items()
    }
    columns = {
        "event_id": f"{rng.getrandbits(64):x}",
        "session_id": rng.choice(["", f"s{age}", f"s{age}", f"t{rng.randrange(200)}"]),
        "platform": rng.choice(["ios", "android", "android", "IOS", ""]),
        "country": rng.choice(["US", "BR", "", f"c{user_index % 25}"]),
        "vip_level": rng.randrange(3),
        "total_spent_usd": rng.choice([0.0, 12.49]),
        "ab_tests": _random_json_text(
            rng, _corrupt_fields(rng, ab_tests) if rng.random() < 0.1 else ab_tests
        ),
        "event_properties": _random_json_text(rng, _corrupt_fields(rng, payload)),
    }
    if rng.random() < 0.02:
        columns |= {"event_timestamp": datetime(1970, 1, 1), "event_date": DEFAULT_DATE}
    if rng.random() < 0.02:
        columns["cohort_date"] = DEFAULT_DATE
    return make_event(
        event_name,
        f"u_{user_index:06d}" if user_index else "",
        age,
        cohort,
        rng.choice(
            ["02:00:00", "02:30:00", "03:00:00.001", "08:15:00.500", "23:59:59.999"]
        ),
        "baseline" if user_index == 1 else rng.choice(RUNS),
        columns=columns,
    )


def _make_bot_burst(size: int) -> list[dict]:
    event_kwargs = {
        "cohort": 5,
        "run": "cheap_traffic",
        "is_first_session": True,
        "install_source": "reseller",
    }
    return [
        make_event("session_start", f"bot_{i}", **event_kwargs) for i in range(size)
    ]


def _random_line(rng: random.Random) -> str | None:
    flat_event = _random_event(rng)
    timestamp = flat_event["event_timestamp"] + timedelta(
        microseconds=rng.choice([0, 999])
    )
    flat_event |= {
        "event_id": rng.choice([f"id{rng.randrange(150)}"] * 8 + ["12", 12]),
        "event_timestamp": timestamp.isoformat(rng.choice("T "))
        + rng.choice(["Z", "+05:30", "-08:00", "", "?"]),
        "cohort_date": rng.choice(
            ["2024-03-01", "2024-03-02T10:00:00", "2024-02-30", "01.03.2024"]
        ),
        "device_model": rng.choice([" Phone ", "true", "[x]", 'ü\n"\\']),
        **dict.fromkeys(
            JSON_FIELDS, {"price_usd": 5.0, "name": "é", "items": [{"n": 1}]}
        ),
    }
    nested_event = {name: flat_event[name] for name in [*ENVELOPE_FIELDS, *JSON_FIELDS]}
    for block, field_names in NESTED_BLOCKS.items():
        nested_event[block] = _corrupt_fields(
            rng, {name: flat_event[name] for name in field_names}
        )
    line = _random_json_text(rng, _corrupt_fields(rng, nested_event))
    return (
        line
        if rng.random() > 0.05
        else rng.choice([None, "", "  ", line + line, f"{line},{line}"])
    )


def _random_flat_row(rng: random.Random) -> dict:
    flat_event = _random_event(rng)
    flat_event["event_timestamp"] += timedelta(microseconds=rng.choice([0, 999]))
    flat_event["cohort_date"] = rng.choice(
        ["2024-03-01", "2024-03-02T10:00:00", "2024-02-30", "", "unknown"]
    )
    values = {
        name: flat_event[name] if rng.random() > 0.05 else None for name in EVENT_FIELDS
    }
    return values | {
        "file_name": rng.choice(["p1/events.parquet", "p 2%/events.parquet"])
    }


def _build_taxonomy() -> list[tuple]:
    return [
        (event_name, field, _TYPE_NAMES[type(values[0])], i % 2 == 0)
        for event_name, fields in PAYLOADS.items()
        for i, (field, values) in enumerate(fields.items())
    ]


def generate_messy_tables(seed: int, size: int = 6000) -> dict[str, list]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    events = (
        [_random_event(rng) for _ in range(size)]
        + _make_bot_burst(520)
        + [make_event("shop_view", run="idle")]
    )
    events += rng.choices(events, k=size // 10)
    rng.shuffle(events)
    jsonl_files = ["j1/events.jsonl.gz", "j=2/events.jsonl.gz", "j3/events.jsonl"]
    return {
        "game_events": events,
        "event_lines": [
            (line_number, rng.choice(jsonl_files), _random_line(rng))
            for line_number in range(size // 8)
        ],
        "flat_events": [_random_flat_row(rng) for _ in range(size // 10)],
        "load_requests": [
            (9, "team_01", "j=2/events.jsonl.gz", "a/b", True, None),
            (1, "team_01", "j1/events.jsonl.gz", "a/b", False, ""),
            (2, "team_01", "p1/events.parquet", "it's", False, None),
            (3, "team_01", "p1/events.parquet", "it's", False, None),
            (4, "team_01", "missing.gz", None, False, "it's"),
            (10, "team_01", "j3/events.jsonl", "x", False, "it's"),
            (5, "team_02", "j3/events.jsonl", "x", True, None),
            (6, "team_02", "p 2%/events.parquet", "", False, None),
            (7, "team_02", "p 2%/events.parquet", "baseline", True, None),
            (8, "../other", "p1/events.parquet", "x", False, None),
        ],
        "run_settings": [
            ("baseline", 7, date_after_launch(0), 9),
            ("cheap_traffic", -3, date_after_launch(1), 8),
            ("", 0, date_after_launch(4), 1),
            ("shelved", 1, date_after_launch(0), 5),
        ],
        "ab_variants": [
            ("onboarding_length", "control", 1, 0.5, True, None, None),
            ("onboarding_length", "brief", 1, 0.3, True, None, None),
            ("onboarding_length", "unused", 2, 0.1, False, None, None),
            ("starter_pack_price", "control", 2, 2.0, True, None, 1.29),
            ("starter_pack_price", "budget", 1, 1.0, True, None, 0.59),
            ("starter_pack_price", "premium", 3, 1.0, True, None, None),
            ("gacha_pity_display", "control", 1, 1.0, True, None, None),
            ("late_game_offer", "control", 1, 0.0, True, 7, None),
            ("late_game_offer", "half_off", 2, 0.0, True, 30, None),
        ],
        "channel_costs": [
            ("organic", 0.0),
            ("ads", 1.5),
            ("reseller", 0.4),
            ("untried", 2.0),
        ],
        "install_plan": [
            (
                date_after_launch(rng.randrange(95, 170)),
                rng.choice([*SOURCES, "untried"]),
                rng.choice([None, 10, 45]),
            )
            for _ in range(120)
        ],
        "promo_calendar": [
            ("always", "standard", "Always", None, None, None),
            (
                "early",
                "limited",
                "Early",
                "h1",
                date_after_launch(0),
                date_after_launch(7),
            ),
            (
                "also early",
                "limited",
                "Twin",
                "h2",
                date_after_launch(0),
                date_after_launch(1),
            ),
            (
                "later",
                "limited",
                "Later",
                "h3",
                date_after_launch(5),
                date_after_launch(40),
            ),
            ("draft", "limited", "Draft", None, date_after_launch(0), None),
            (
                "fair",
                "login_event",
                "Fair",
                None,
                date_after_launch(8),
                date_after_launch(8),
            ),
            (
                "backwards",
                "login_event",
                "Backwards",
                None,
                date_after_launch(9),
                date_after_launch(2),
            ),
        ],
        "shop_products": [
            ("starter_pack", "Starter", 4.99, 10),
            ("pouch", "Pouch", 5.0, None),
        ],
        "payload_fields": _build_taxonomy(),
    }
