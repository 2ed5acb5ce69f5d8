"""Warehouse jobs: bronze, silver and gold loads, exports, and incremental updates."""
