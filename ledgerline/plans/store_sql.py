"""Expected-result SQL for the hashed store code, for checking store-dependent reports.

The store hash is Murmur3 (x86, 32-bit, seed 42) over the id's UTF-8 bytes,
with each byte past the last whole 4-byte block mixed alone as a
sign-extended block. Written here in plain SQL (DuckDB dialect), with
arithmetic modulo 2^32 in 128-bit integers.
"""

_M = "4294967296"


def _mix_k(k: str) -> str:
    k1 = f"(({k})::HUGEINT * 3432918353 % {_M})"
    k2 = f"(({k1} * 32768) % {_M} + {k1} // 131072)"
    return f"(({k2}) * 461845907 % {_M})"


def _mix_h(h: str, k: str) -> str:
    h1 = f"xor(({h})::HUGEINT, {_mix_k(k)})"
    h2 = f"(({h1} * 8192) % {_M} + {h1} // 524288)"
    return f"(({h2}) * 5 + 3864292196) % {_M}"


def _byte(k: str) -> str:
    return f"('0x' || substr(hx, 2 * ({k}) + 1, 2))::BIGINT"


def store_codes_sql(ids_sql: str) -> str:
    """SQL giving (order_id, store_id) for the distinct ``order_id`` values of ``ids_sql``."""
    words = (
        f"list_transform(range(n // 4), lambda i: {_byte('4*i')} + {_byte('4*i+1')} * 256 + "
        f"{_byte('4*i+2')} * 65536 + {_byte('4*i+3')} * 16777216)"
    )
    tail = (
        f"list_transform(range(n - n % 4, n), lambda j: CASE WHEN {_byte('j')} >= 128 "
        f"THEN {_byte('j')} + 4294967040 ELSE {_byte('j')} END)"
    )
    return f"""
SELECT order_id, 'S0' || CAST(abs(CASE WHEN x >= 2147483648 THEN x - 4294967296 ELSE x END) % 5 + 1 AS VARCHAR) AS store_id
FROM (
  SELECT order_id, xor(x5, x5 // 65536) AS x FROM (
    SELECT order_id, (x4 * 3266489909) % {_M} AS x5 FROM (
      SELECT order_id, xor(x3, x3 // 8192) AS x4 FROM (
        SELECT order_id, (x2 * 2246822507) % {_M} AS x3 FROM (
          SELECT order_id, xor(x1, x1 // 65536) AS x2 FROM (
            SELECT order_id, xor(list_reduce(list_prepend(42::HUGEINT, ks::HUGEINT[]), lambda acc, k: {_mix_h('acc', 'k')}),
                                 n::HUGEINT) AS x1
            FROM (
              SELECT order_id, n, list_concat({words}, {tail}) AS ks
              FROM (SELECT order_id, hex(encode(order_id)) AS hx, octet_length(encode(order_id)) AS n
                    FROM (SELECT DISTINCT order_id FROM ({ids_sql}) AS ids WHERE order_id IS NOT NULL) AS d) AS b
            ) AS blocks
          ) AS h1) AS h2) AS h3) AS h4) AS h5
) AS h6
"""
