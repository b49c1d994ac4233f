"""A plain-Python Murmur3 (x86, 32-bit) with the tail handling of the store hash:
each byte past the last whole 4-byte block is mixed alone as a sign-extended
32-bit block. Used to check the Spark expression row by row."""

MASK = 0xFFFFFFFF


def _rotl(x: int, r: int) -> int:
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k1(k: int) -> int:
    k = (k * 0xCC9E2D51) & MASK
    k = _rotl(k, 15)
    return (k * 0x1B873593) & MASK


def _mix_h1(h: int, k: int) -> int:
    h ^= k
    h = _rotl(h, 13)
    return (h * 5 + 0xE6546B64) & MASK


def hash32(text: str, seed: int = 42) -> int:
    data = text.encode("utf-8")
    h = seed & MASK
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h = _mix_h1(h, _mix_k1(int.from_bytes(data[i : i + 4], "little")))
    for b in data[aligned:]:
        signed = b - 256 if b >= 128 else b
        h = _mix_h1(h, _mix_k1(signed & MASK))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= (1 << 31) else h


def store_for(order_id: str, stores: int = 5) -> str:
    return f"S{abs(hash32(order_id)) % stores + 1:02d}"
