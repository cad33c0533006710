SELECT line_id, description FROM revenue_lines
