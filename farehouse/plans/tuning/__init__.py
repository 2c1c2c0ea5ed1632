"""File layouts that make selective reads cheap."""
