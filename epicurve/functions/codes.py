"""Labels of the census year and age-group codes."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Census estimate code -> what the estimate is (code 10 is the mid-2017 estimate).
YEAR_LABELS = {
    1: "4/1/2010 census",
    2: "4/1/2010 est. base",
    3: "7/1/2010 est.",
    4: "7/1/2011 est.",
    5: "7/1/2012 est.",
    6: "7/1/2013 est.",
    7: "7/1/2014 est.",
    8: "7/1/2015 est.",
    9: "7/1/2016 est.",
    10: "7/1/17 est.",
}

# Census age-group code -> age band; 0 is the total of all bands.  Code 8 reads
# "35-38" in the published labels, and is kept so.
AGEGRP_LABELS = {
    0: "Total",
    1: "0-4",
    2: "5-9",
    3: "10-14",
    4: "15-19",
    5: "20-24",
    6: "25-29",
    7: "30-34",
    8: "35-38",
    9: "40-44",
    10: "45-49",
    11: "50-54",
    12: "55-59",
    13: "60-64",
    14: "65-69",
    15: "70-74",
    16: "75-79",
    17: "80-84",
    18: "85+",
}


def decode(code, labels: dict) -> Column:
    """Label of a code from a literal map; an unknown code gives NULL."""
    c = F.col(code) if isinstance(code, str) else code
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.try_element_at(mapping, c)
