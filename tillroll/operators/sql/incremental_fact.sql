select * from ({fct_invoice_lines}) f
