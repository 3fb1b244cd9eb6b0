-- uses: checkpointed
SELECT * FROM checkpointed
