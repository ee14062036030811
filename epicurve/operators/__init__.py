"""DataFrame operators on keyed daily series, the feed, census and hospitals."""
