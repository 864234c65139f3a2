"""The domain constants hang together."""

from supplyscore import config


def test_weights_sum_to_one_and_cover_scored_categories():
    assert abs(sum(w for _, w in config.CATEGORY_WEIGHTS) - 1.0) < 1e-12
    assert config.SCORED_CATEGORIES == ("Environmental", "Social", "Governance")


def test_catalogues_are_disjoint_and_titled():
    disclosures = [c for codes in config.DISCLOSURE_CODES.values() for c in codes]
    topics = [c for codes in config.TOPIC_CODES.values() for c in codes]
    assert len(disclosures) == len(set(disclosures)) == 17
    assert len(topics) == len(set(topics)) == 13
    assert not set(disclosures) & set(topics)
    assert set(config.SEED_TITLES) == set(disclosures) | set(topics)
    assert all(config.SEED_TITLES[c] for c in config.SEED_TITLES)


def test_bands_ascend_and_have_colours():
    lowers = [lower for _, lower in config.RISK_BANDS]
    assert lowers == sorted(lowers)
    assert set(config.BAND_COLOURS) == set(config.BAND_NAMES)
