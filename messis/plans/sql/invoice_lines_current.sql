-- Latest version of every invoice line.
SELECT line_id, ano, mes, dh_emi, cod, xprod, codfil, xfantemit, xmun, tipo, qcom, vuncom, received_at
FROM invoice_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1
