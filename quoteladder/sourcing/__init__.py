"""Price the line items in buyers' shopping lists."""
