"""Four small synthetic CSV sources for tests."""

from adtally.sources import schemas

SOURCES = {
    "campaigns": [
        'A,"Sale, ""big""\nand bold",Email,Upsell,North,2025-01-01,2025-01-03,500',
        "B,Launch,Display,Loyalty,South,2025-01-01,2025-01-02,500",
        "B,Draft,Display,Loyalty,South,,,0",
    ],
    "ad_performance": [
        "A,2025-01-01,1000,50,100",
        "A,2025-01-02,1000,50,100",
        "B,2025-01-01,1000,10,100",
        "B,2025-01-02,0,0,5",
    ],
    "daily_conversions": ["A,2025-01-01,10,800,80"],
    "audience_segments": ["A,Regulars,500,50"],
}
CAMPAIGN_WITHOUT_ADS = "C,Idle,Email,Upsell,North,2025-01-01,2025-01-02,500"


def write_sources(folder, **overrides):
    """Write the CSV sources to a new directory, with optional per-source line overrides."""
    folder.mkdir()
    for name, lines in (SOURCES | overrides).items():
        header = ",".join(schemas.SOURCES[name].names)
        (folder / f"drop_{name}.csv").write_text("\n".join([header, *lines]) + "\n")
    return str(folder)
