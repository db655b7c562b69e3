-- Text cut to 300 code points, the last being an ellipsis.
if(length(ARG) > 300, left(ARG, 299) || '…', ARG)
