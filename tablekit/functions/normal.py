"""Text in one letter case and one Unicode form, so that spellings of the same words are equal.

Spark has no built-in for Unicode forms, so :data:`folded` runs in Python on Arrow batches. Its code
travels with the task, and executors need no installed copy of the package. Apply it to distinct
values where you can.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: All characters that Unicode calls white space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"


def fold_text(text: str) -> str:
    """``text`` decomposed, in folded case, and composed again."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFD", text).casefold())


@F.pandas_udf(StringType())
def folded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Column function: each text without outer white space, as :func:`fold_text` gives it; NULL stays NULL."""
    for batch in texts:
        yield batch.map(lambda text: fold_text(text.strip(WHITE_SPACE)), na_action="ignore").astype(object)
