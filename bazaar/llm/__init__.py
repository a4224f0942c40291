"""Training-data operators over text, vector and web-page tables; each module is one operator."""
