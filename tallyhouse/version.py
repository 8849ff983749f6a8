"""A fingerprint of this library's code.

Stored layers, warehouse tables and stream checkpoints are keyed by their
input and by this fingerprint, so results built by other code are never
reused.
"""

import hashlib
import pathlib

_PACKAGE = pathlib.Path(__file__).resolve().parent


def _fingerprint() -> str:
    digest = hashlib.sha256()
    for path in sorted(_PACKAGE.rglob("*.py")):
        digest.update(str(path.relative_to(_PACKAGE)).encode())
        digest.update(path.read_bytes())
    return digest.hexdigest()[:16]


CODE_FINGERPRINT = _fingerprint()
