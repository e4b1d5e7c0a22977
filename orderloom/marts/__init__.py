"""The orders and items marts, and the line-level and order-level facts they are built from."""
