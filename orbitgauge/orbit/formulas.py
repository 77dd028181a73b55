"""Apply long chains of dependent SQL formulas without exponential growth of the query plan."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

Block = Mapping[str, str]

_NUMBER = re.compile(r"(?<![\w.])\d+(\.\d+)?(e[+-]?\d+)?(?![\w.])")


def with_formulas(df: DataFrame, *blocks: Block) -> DataFrame:
    """Evaluate the blocks in order and add the columns of the last block.

    A block maps column names to SQL expressions, which may reference earlier names. Names that start
    with an underscore are local to their block. Numeric literals without a type suffix are doubles.

    Each block emits its outputs through a one-row generator, for two reasons. First, it blocks
    predicate pushdown, which would rewrite a downstream filter in terms of the raw inputs and grow it
    exponentially. Second, each block compiles to a separate Java method, small enough for the JIT.
    """
    conflicting_cols = {name.lower() for name in df.columns} & {
        name for block in blocks for name in block
    }
    if conflicting_cols:
        raise ValueError(
            f"The orbit model needs these column names for itself: {sorted(conflicting_cols)}"
        )

    live_cols: list[str] = []
    for index, block in enumerate(blocks):
        exprs = {
            name: _NUMBER.sub(r"\g<0>D", sql) + f" AS {name}"
            for name, sql in block.items()
        }
        used_here, used_later = _referenced_names([block]), _referenced_names(
            blocks[index + 1 :]
        ) or set(block)
        temp_cols = [name for name in block if name in used_here]
        output_cols = [
            name for name in block if name in used_later and not name.startswith("_")
        ]
        drop_cols = temp_cols + [name for name in live_cols if name not in used_later]
        df = df.selectExpr("*", *(exprs[name] for name in temp_cols)).selectExpr(
            f"* EXCEPT ({', '.join(drop_cols)})" if drop_cols else "*",
            f"inline(array(struct({', '.join(name if name in temp_cols else exprs[name] for name in output_cols)})))",
        )
        live_cols = [name for name in live_cols if name in used_later] + output_cols
    return df


def _referenced_names(blocks: Iterable[Block]) -> set[str]:
    return {
        token
        for block in blocks
        for sql in block.values()
        for token in re.findall(r"\w+", sql)
    }
