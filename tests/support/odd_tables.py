"""Generate a small synthetic warehouse of edge cases and deliberately corrupted rows.

Values are sampled from short lists, so ties, duplicates and exact boundary values are common.
"""

from collections import Counter
from datetime import date, datetime, time, timedelta
from random import Random

from adtally.exports.parsing import SCHEMAS_BY_KIND
from adtally.sources import schemas
from tests.support.frames import export_file

_BASE_DATE = date(2025, 2, 10)
_SKEWED_CAMPAIGN_ID = "CAMP_001"
# The last two IDs sort differently by code point than by UTF-16 code unit.
_EDGE_CASE_IDS = [
    "",
    " camp_002",
    "CAMP_002 ",
    "CAMP_" + "9" * 19,
    "CAMP_\uff5e",
    "CAMP_\U0001f3af",
]
_NAMES = [
    "Sale",
    None,
    "",
    "NA",
    ' a, "b"\\ ',
    "two\nlines",
    "cr\r\nlf",
    "é" * 100,
    "x" * 101,
]
_CHANNELS = (
    ["Email"] * 5
    + ["Display"] * 3
    + ["Paid Search", "paid\t search", " Email", "", None]
)
_TYPES = ["Upsell"] * 3 + ["Loyalty"] * 3 + ["upsell", None]
_REGIONS = ["North"] * 4 + ["South"] * 2 + ["NORTH", None]

_FIELD_VALUES_BY_TYPE = {
    schemas.STRING: [
        "A",
        "B",
        " b ",
        '"x, ""y"""',
        '"NA"',
        '""',
        "a\\b",
        "é",
        'a"b',
        '"a"b',
    ],
    schemas.DATE: ["2024-02-29"] * 9
    + ['"2025-01-31"', "N/A", "2025-02-29", "2025-1-5", "20250105"],
    schemas.LONG: ["7", "7.0", "-3", '"12"'] * 3
    + ["", "null", "7.00", "12k", "1" * 16, "\u0667"],
    schemas.AMOUNT: ["1.005", "-2.675", "3", "0.1000000001"] * 3
    + ["NaN", "$4", "5.", " 6", "1e3"],
}


def _random_date(random: Random) -> date:
    return _BASE_DATE + timedelta(
        random.choice([-400, -30, 0, 7, 14, 21, 49, 77, 100, 115])
    )


def _random_campaign(random: Random, campaign_id: str | None) -> dict:
    start = _random_date(random)
    end = start + timedelta(random.choice([7, 14, 28, 28, 28, 35, 1, 0, -2]))
    return {
        "campaign_id": campaign_id,
        "campaign_name": random.choice(_NAMES),
        "channel": random.choice(_CHANNELS),
        "campaign_type": random.choice(_TYPES),
        "region": random.choice(_REGIONS),
        "start_date": random.choice([start] * 12 + [None]),
        "end_date": random.choice([end] * 12 + [None]),
        "budget_usd": random.choice([100, 250, 400, 1000] * 4 + [0.01, 0, -5, None]),
    }


def _random_fact_key(random: Random, campaign: dict) -> dict:
    day = (campaign["start_date"] or _BASE_DATE) + timedelta(random.randint(-2, 30))
    delay = timedelta(
        days=random.choice([1] * 6 + [-3, 0, 8, 14, 60]), hours=random.choice([0, 9])
    )
    return {
        "campaign_id": campaign["campaign_id"],
        "date": random.choice([day] * 40 + [None, None, day - timedelta(700)]),
        "received_at": datetime.combine(day, time()) + delay,
    }


def _random_ad_metrics(random: Random) -> dict:
    return {
        "impressions": random.choice([1000, 2000, 8000] * 5 + [0, -1, None]),
        "clicks": random.choice([10, 20, 25, 50] * 4 + [0, -30, 500, 501, None]),
        "spend_usd": random.choice(
            [10, 10, 10, 12.5, 30, 30.01] * 3 + [0.01, 3.33, 0, -2, None]
        ),
    }


def _random_conversion_metrics(random: Random) -> dict:
    return {
        "conversions": random.choice([0, 1, 1, 2, 8] * 4 + [-1, 90, None]),
        "revenue_usd": random.choice([0, 5, 10, 15, 30, 45.5, 100.04, -10, None]),
        "avg_order_value": random.choice([0, 5, 5.01, 15.02, 12.51, -1, None]),
    }


def _generate_facts(random: Random, campaigns: list[dict], metrics_fn) -> list[dict]:
    fact_campaigns = [
        row for row in campaigns for _ in range(random.choice([0, 1, 1, 2, 8, 30, 30]))
    ]
    fact_campaigns += [campaigns[0]] * (len(fact_campaigns) // 2)
    rows = [
        _random_fact_key(random, campaign) | metrics_fn(random)
        for campaign in fact_campaigns
    ]
    return rows + random.sample(rows, len(rows) // 20)


def _generate_edits(random: Random, campaigns: list[dict]) -> list[dict]:
    campaigns_with_id = [row for row in campaigns if row["campaign_id"] is not None]
    rows = []
    for edit_id in range(150):
        row = random.choice(
            [
                campaigns[0],
                random.choice(campaigns_with_id),
                random.choice(campaigns_with_id),
            ]
        )
        edited_at = datetime.combine(row["start_date"] or _BASE_DATE, time())
        edited_at += timedelta(
            random.randint(5, 20), microseconds=random.choice([0, 0, 1, 9**10])
        )
        change = random.choice(
            [{}, {}, {"channel": "Display"}, {"region": None}, {"budget_usd": 0}]
            + [{"budget_usd": 700}] * 2
            + [{"is_deleted": True, **dict.fromkeys(schemas.CAMPAIGN_ATTRIBUTES)}]
        )
        rows.append(row | change | {"edit_id": edit_id, "edited_at": edited_at})
    return rows + random.sample(rows, 10)


def _generate_restatements(random: Random, ads: list[dict]) -> list[dict]:
    keyed_ads = [ad for ad in ads if ad["campaign_id"] is not None and ad["date"]]
    keys = [{"campaign_id": ad["campaign_id"], "date": ad["date"]} for ad in keyed_ads]
    row_counts = Counter(key["campaign_id"] for key in keys)
    single_row_keys = [key for key in keys if row_counts[key["campaign_id"]] == 1]
    unmatched_keys = [
        {"campaign_id": f"CAMP_{n:03d}", "date": "2022-01-01"} for n in range(1, 90, 4)
    ]
    restated_keys = random.choices(random.sample(keys, 60) + unmatched_keys, k=120)
    rows = [key | _random_ad_metrics(random) for key in restated_keys]
    rows += [key | {"spend_usd": 0} for key in single_row_keys[:8]]
    return [
        row
        | {
            "restatement_id": index,
            "restated_at": datetime(2025, 7, random.randint(1, 3)),
        }
        for index, row in enumerate(rows)
    ]


def _generate_export_lines(random: Random) -> list[dict]:
    rows = []
    for file_index in range(32):
        kind = list(SCHEMAS_BY_KIND)[file_index % len(SCHEMAS_BY_KIND)]
        fields = random.sample(SCHEMAS_BY_KIND[kind].fields, len(SCHEMAS_BY_KIND[kind]))
        header = ",".join(field.name for field in fields)
        first_line = random.choice(
            [header] * 9 + ["\ufeff" + header] * 2 + [header + ",x", "", None]
        )
        records = [
            ",".join(
                random.choice(_FIELD_VALUES_BY_TYPE[field.dataType]) for field in fields
            )
            for _ in range(30)
        ]
        lines = [
            first_line,
            *records,
            records[0],
            "",
            None,
            header,
            records[1] + ",",
            '"open',
            " ",
        ]
        line_ending = random.choice(["", "\r"])
        lines = [line if line is None else line + line_ending for line in lines]
        file_rows = export_file(
            f"drop/{file_index}.csv", random.choice([kind] * 15 + ["other"]), *lines
        )
        rows += file_rows[1:] if file_index == 5 else file_rows
    return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every warehouse table.

    The data is skewed: one campaign accounts for about a third of the facts and edits.
    """
    random = Random(seed)
    ids = (
        [f"CAMP_{number:03d}" for number in range(2, 90)]
        + _EDGE_CASE_IDS
        + [None, None, "CAMP_007"]
    )
    skewed_campaign = _random_campaign(random, _SKEWED_CAMPAIGN_ID) | {
        "budget_usd": 5000,
        "start_date": _BASE_DATE,
    }
    known_campaigns = [skewed_campaign] + [
        _random_campaign(random, campaign_id) for campaign_id in ids
    ]
    all_campaigns = known_campaigns + [
        _random_campaign(random, orphan_id)
        for orphan_id in ("camp_003 ", "camp_002", "CAMP_X")
    ]
    ads = _generate_facts(random, all_campaigns, _random_ad_metrics)
    segments = [
        {
            "campaign_id": random.choice(all_campaigns)["campaign_id"],
            "segment": random.choice(
                ["New", "Lapsed", "Mobile", "new ", "a,\nb", "", None]
            ),
            "audience_size": random.choice([0, 500, None]),
            "targeted_spend": random.choice([10, 20, 70.5, 0, -1, None]),
        }
        for _ in range(500)
    ]
    return {
        "campaigns": known_campaigns + random.sample(known_campaigns[1:], 3),
        "ad_performance": ads,
        "daily_conversions": _generate_facts(
            random, all_campaigns, _random_conversion_metrics
        ),
        "audience_segments": segments,
        "campaign_edits": _generate_edits(random, all_campaigns),
        "ad_restatements": _generate_restatements(random, ads),
        "export_lines": _generate_export_lines(random),
    }
