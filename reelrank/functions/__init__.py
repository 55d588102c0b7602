"""Column-level helpers: id-list splitting, list checks and console text."""

from reelrank.functions.display import cell_text
from reelrank.functions.idlist import id_list, list_flags

__all__ = ["cell_text", "id_list", "list_flags"]
